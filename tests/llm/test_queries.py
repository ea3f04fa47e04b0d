"""The corpus jobs over small made-up tables with nulls, repeats, texts of emoji only, and no rows at all."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from pollumetry.llm import queries

WORDS = {"en": "the river runs under an old bridge near town and people walk there".split(), "de": "der Fluss läuft unter einer alten Brücke und die Leute gehen dort".split()}
ODD = [None, "", " \n\t", "😀🎉", "12 34 ...", "x"]

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def prose(rng, lang, count):
    return " ".join(rng.choices(WORDS[lang], k=count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [prose(rng, lang, rng.randrange(30, 200)) for lang in ("en", "de") for _ in range(60)]
    return found + ODD + found[:4] + [found[0].replace(" ", "  ")]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("tables"))
    lang = lambda i: None if i % 11 == 0 or i >= 120 else "en" if i < 60 else "de"
    rows = {
        "documents": [(i, text, lang(i), None if i % 3 else "web", None) for i, text in enumerate(texts)],
        "labels": [(i, None, int(i % 5 == 0) if i % 7 else None) for i in range(100)],
        "pages": [(1, "u", "<html><body><article><h1>Title</h1><p>Text &amp; more.</p></article></body></html>"), (2, None, None), (3, "v", "")],
        "benchmark": [(5, " ".join(texts[2].split()[3:20])), (40, "Bridge!"), (7, None), (None, "😀🎉")],
        "embeddings": [(i, [rng.uniform(-1, 1) for _ in range(6)], i % 4) for i in range(250)] + [(300, None, 1), (301, [None] * 6, 1), (400, [float("nan")] * 6, None)],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


fold = lambda i, folds: zlib.crc32(str(i).encode()) % folds


def test_packed_documents(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    rows = queries.packed_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.piece, r.start, r.length, r.ids_crc32) == (0, 0, len(ids), zlib.crc32(ids.tobytes()))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in rows) // 4096)


def test_near_and_exact_duplicates(spark, folder, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    near = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    prints = [fingerprint(text) for text in texts]
    assert [near[i].fingerprint for i in range(len(texts))] == prints
    component = list(range(len(texts)))
    for _ in component:
        component = [min(component[j] for j in range(len(texts)) if (int(prints[i], 16) ^ int(prints[j], 16)).bit_count() <= 2) for i in range(len(texts))]
    assert [near[i].component_id for i in range(len(texts))] == component
    exact = {r.doc_id: r for r in queries.exact_duplicate_documents(spark, folder).collect()}
    plain = ["".join((text or "").split()) for text in texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(exact[i][1:5]) == (keep, len(same), keep == i, hashlib.sha256(text.encode()).hexdigest())


def test_classified_documents(spark, folder, texts):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    toxic = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    for i, text in enumerate(texts):
        assert languages[i].held_out == toxic[i].held_out == (fold(i, 4) == 2)
        assert 0 <= languages[i].score <= 1 and 0 <= toxic[i].score <= 1 and toxic[i].predicted == int(toxic[i].score >= 0.3)
        if not any(map(str.isalpha, text or "")):
            assert languages[i].lang_pred == "und"
        elif i < 120:
            assert languages[i].lang_pred == ("en" if i < 60 else "de")


def test_scored_searched_and_encoded(spark, folder, texts):
    scores = {r.doc_id: r for r in queries.document_scores(spark, folder).collect()}
    assert all(scores[i].held_out == (fold(i, 5) == 1) and scores[i].n_tokens == len((text or "").split()) + 1 for i, text in enumerate(texts))
    nearest = queries.nearest_vectors(spark, folder).collect()
    assert sorted({r.query_id for r in nearest}) == [0, 100, 200] and len(nearest) == 30
    encoded = queries.piece_encoded_documents(spark, folder).collect()
    assert len(encoded) == len(texts) and all(r.restored for r in encoded)
    lines = queries.documents_without_repeated_lines(spark, folder).collect()
    assert len(lines) == len(texts)


def test_pages_benchmark_and_sample(spark, folder, texts):
    pages = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_texts(spark, folder).collect()}
    assert pages == {1: ("u", "Title\nText & more.", 18), 2: (None, "", 0), 3: ("v", "", 0)}
    hits = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    assert len(hits) == len(texts) and hits[2].n_hit >= 17 and hits[2].contaminated
    assert hits[2].items_sha256 == hashlib.sha256(b"40,5" if "bridge" in texts[2] else b"5").hexdigest()
    assert (hits[123].n_hit, hits[123].n_items, hits[123].contaminated) == (1, 0, True) and not hits[120].contaminated
    drawn = queries.benchmark_like_documents(spark, folder).collect()
    pool = sum(len((text or "").split()) >= 20 for text in texts)
    assert sorted(r["rank"] for r in drawn if r["rank"]) == list(range(1, pool // 10 + 1)) and len(drawn) == len(texts)


def test_pipeline_keeps_one_of_each_text(spark, folder, texts):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept and kept <= set(range(len(texts))) and not kept & {124 + 2 + i for i in range(4)}


@pytest.mark.parametrize("job", [
    queries.packed_documents, queries.near_duplicate_documents, queries.exact_duplicate_documents, queries.toxic_documents, queries.document_languages,
    queries.nearest_vectors, queries.document_scores, queries.documents_without_repeated_lines, queries.page_texts, queries.piece_encoded_documents,
    queries.benchmark_like_documents, queries.contaminated_documents, corpus_pipeline.run,
], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
