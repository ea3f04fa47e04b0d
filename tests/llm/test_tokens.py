"""Packing, piece encoding and the suffix tree: exact round trips and direct recomputation."""

import math
import random
import time
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyspark.sql.functions as F
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pollumetry.llm import packing, pieces, suffix_tree
from pollumetry.llm.common import id_fold
from pollumetry.llm.suffix_tree import DEPTH
from pollumetry.session import checkpoint_root


def test_word_by_word_ids_equal_whole_text(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    words, whole = packing.WordIds(open(path).read()), Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("ab Zé'sñß12_.,\n\t\xa0\x85|<>²İΣσ́漢"), max_size=40))
    def same(text):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    same()


def test_letter_runs_outlast_forgotten_words(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    words = packing.WordIds(open(f"{tokenizer_dir}/word_bpe_49k.json").read())
    before = words.encode("ab ab- -ab ab-ab -ab-")
    words.encode("x")
    assert list(words) == ["x"] and {"ab", "-"} <= words.runs.keys()
    assert words.encode("ab ab- -ab ab-ab -ab-") == before


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 200), max_size=40))
def test_plan_places_everything_without_overlap(histogram):
    plan = packing.plan_packing(histogram, 100)
    spans, placed = defaultdict(list), Counter()
    for length, rank, items, first, offset, each in plan.rows:
        assert placed[length] == rank
        placed[length] += items
        for i in range(items):
            spans[first + i // each].append((offset + i % each * length, length))
    assert placed == Counter(histogram)
    assert sorted(spans) == list(range(plan.sequences))
    for span in spans.values():
        end = 0
        for offset, length in sorted(span):
            assert offset == end
            end += length
        assert end <= 100


def test_packed_sequences_hold_every_document(documents, tokenizer_dir):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["the", "Of", "sensor", "reading.", "42"], k=rng.randrange(90))) for _ in range(80)] + [None, "", "the " * 700]
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = packing.packed_documents(documents(texts, piece=["x"] * len(texts)), path, 64)
    joined = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in packing.sequences(rows).collect()}
    whole = Tokenizer.from_file(path)
    back = defaultdict(dict)
    for row in rows.collect():
        back[row.doc_id][row.start] = joined[row.sequence_id][row.offset : row.offset + row.length]
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(back[i].items()) for t in ids] == whole.encode(text or "", add_special_tokens=False).ids + [1]
    total = sum(map(len, joined.values()))
    assert max(map(len, joined.values())) <= 64 and len(joined) <= math.ceil(total / 64) * 1.05 + 1
    assert packing.packed_documents(documents([]), path).collect() == []


def test_nbest_scores_equal_all_segmentations(tokenizer_dir):
    lattice = pieces.PieceLattice(open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb").read())

    def every(text):
        if not text:
            yield 0.0
        for end in range(1, len(text) + 1):
            found = lattice.pieces.get(text[:end]) or (lattice.spelt(text[0]) if end == 1 else None)
            if found:
                yield from (found[0] + rest for rest in every(text[end:]))

    for text in ["the inn", "a\nb  c", "one. two", "☃é", "x"]:
        expected = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[: lattice.nbest]
        assert np.allclose(lattice.encode(text)[1], expected)


def test_nbest_ids_are_different_segmentations_with_their_scores(tokenizer_dir):
    lattice = pieces.PieceLattice(open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb").read())
    score_of = {i: score for score, (i,) in lattice.pieces.values()} | dict.fromkeys(lattice.byte_ids, lattice.byte_score)
    for text in ["the inn", "a\nb  c", "one. two one. two", "☃é", "aaaaaaaaaaaa " * 30]:
        best, scores, changes = lattice.encode(text)
        further = []
        for one in changes:
            ids = best
            for at, removed, new in reversed(one):
                ids = ids[: 4 * at] + new + ids[4 * (at + removed) :]
            further.append(ids)
        assert len({best, *further}) == len(scores) == (1 if text == "☃é" else lattice.nbest)
        for ids, score in zip([best, *further], scores):
            assert lattice.decode(ids) == text
            assert math.isclose(sum(score_of[i] for i in memoryview(ids).cast("I")), score, rel_tol=1e-9)


def test_pieces_round_trip(documents, tokenizer_dir):
    texts = ["Hello  world\n\tx é ☃ ", "", None, " lead", "\x00\r\n漢字 " * 50, "a" * 5000]
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    rows = pieces.decoded(pieces.encoded(documents(texts, scores=["x"] * len(texts)), path), path).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == texts and [row.restored for row in rows] == [None if text is None else True for text in texts]
    whole = pieces.encoded(documents(texts), path).select("text", "piece_ids", "scores", pieces.further_ids().alias("further")).where("text <> ''")
    for row in whole.collect():
        assert len({bytes(row.piece_ids), *map(bytes, row.further)}) == len(row.scores)
        again = documents(["x"] * len(row.further)).join(documents(["x"] * len(row.further)).sparkSession.createDataFrame(enumerate(row.further), "doc_id long, piece_ids binary"), "doc_id")
        assert all(r.decoded == row.text for r in pieces.decoded(again, path).collect())
    assert pieces.encoded(documents([]), path).collect() == []


def suffix_tree_by_hand(texts):
    """The chance of a byte after the bytes before it, from counts of all contexts in ``texts``."""
    counts = defaultdict(Counter)
    for text in texts:
        data = b"\n" * DEPTH + text + b"\n"
        for i in range(DEPTH, len(data)):
            for depth in range(DEPTH + 1):
                counts[data[i - depth : i]][data[i]] += 1

    @cache
    def chance(context, byte):
        n = counts[context]
        total = sum(n.values())
        if not context:
            return (n[byte] + 0.5) / (total + 128)
        before = chance(context[1:], byte)
        gain = sum(k * math.log(k / total / chance(context[1:], b)) for b, k in n.items())
        return (n[byte] + 4 * before) / (total + 4) if gain >= 20 else before

    return chance


def test_suffix_tree_and_base_score_equal_direct_computation(documents, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(suffix_tree, "AT_ONCE", 500)
    rng = random.Random(6)
    # Compound words, many of them unseen in training: their parts are predictable, their frequencies are not.
    compound = lambda: "".join(rng.choices(["The", "ban", "ana", "of", "ory", "lun", "kesh", "mid", "pra", "tilo"], k=rng.randrange(3, 6)))
    texts = [" ".join(compound() for _ in range(rng.randrange(1, 60))) for _ in range(300)] + [None, "", "unseen é words", "long " * 2000]
    rows = suffix_tree.text_scores(documents(texts, score=["x"] * len(texts)), F.col("doc_id") % 5 == 1).collect()
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(token for i, found in enumerate(tokens) if i % 5 != 1 for token in found)
    total, distinct = sum(counts.values()), len(counts)
    joined = [" ".join(found[:-1]).encode() for found in tokens]
    chance = suffix_tree_by_hand([text for i, text in enumerate(joined) if i % 5 != 1])
    flat = 0.0
    assert len(rows) == len(texts)
    for row in rows:
        found = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in found), rel_tol=1e-9)
        data = b"\n" * DEPTH + joined[row.doc_id] + b"\n"
        assert math.isclose(row.score, sum(math.log10(chance(data[i - DEPTH : i], data[i])) for i in range(DEPTH, len(data))), rel_tol=1e-9)
        flat += row.held_out * sum(math.log10(chance(b"", byte)) for byte in data[DEPTH:])
    # Contexts must help on held-out texts.
    assert sum(row.score for row in rows if row.held_out) > 0.8 * flat
    assert all(math.isclose(sum(chance(context, byte) for byte in range(256)), 1, rel_tol=1e-9) for context in (b"", b"a", b"an", b"ana", b"zz"))


def test_scratch_space_of_text_scores_stays_near_the_size_of_the_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 20_000)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)]
    texts = [" ".join(rng.choices(words, k=3000)) for _ in range(60)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    assert suffix_tree.text_scores(documents(texts), F.col("doc_id") % 5 == 1).count() == 60
    # All blocks hold mostly the same n-grams, which must not be written once for each block.
    size = sum(file.stat().st_size for folder in set(root.iterdir()) - before for file in folder.rglob("*.parquet"))
    assert 0 < size < 2 * sum(map(len, texts))


def test_suffix_tree_without_texts_to_learn_from(documents):
    rows = suffix_tree.text_scores(documents(["ab", None]), F.lit(True)).orderBy("doc_id").collect()
    assert [(row.n_known, row.train_tokens) for row in rows] == [(0, 0)] * 2
    assert np.allclose([row.score for row in rows], [-3 * math.log10(256), -math.log10(256)])
    assert suffix_tree.text_scores(documents([]), F.lit(False)).collect() == []


def test_folds_follow_the_checksum_of_the_id(documents):
    assert [row.fold for row in documents(["a"] * 12).select(id_fold(F.col("doc_id"), 5).alias("fold")).collect()] == [zlib.crc32(str(i).encode()) % 5 for i in range(12)]


def test_close_lengths_are_planned_at_once():
    started = time.process_time()
    plan = packing.plan_packing({length: 7 * length % 90 + 10 for length in range(520, 568)})
    assert time.process_time() - started < 5
    tokens = sum(length * (7 * length % 90 + 10) for length in range(520, 568))
    assert plan.sequences <= 1.05 * max(tokens / 4096, sum(7 * length % 90 + 10 for length in range(520, 568)) / 7)


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(13, 99), st.integers(1, 4), min_size=1, max_size=6))
def test_fullest_configuration_is_the_best_of_all(stock):
    sizes = sorted(stock, reverse=True)
    every = [dict(zip(sizes, n)) for n in product(*[range(stock[size] + 1) for size in sizes]) if n[0]]
    fits = [sum(size * n for size, n in one.items()) for one in every]
    found = packing.fullest_configuration(sizes, stock, 100)
    assert sum(size * n for size, n in found.items()) == max(total for total in fits if total <= 100)
    assert found[sizes[0]] and all(n <= stock[size] for size, n in found.items())
