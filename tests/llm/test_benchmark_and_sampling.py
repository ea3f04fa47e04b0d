"""Importance resampling, benchmark passages and hard negatives against brute force on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pollumetry.llm import decontamination, negatives, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", "...", "É é ß 漢字  x", "a" * 50_000, "1-2-3 " * 3000]


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(rng, count, words):
    vocabulary = ["Lorem", "ipsum", "dolor,", "sit", "amet!", "ñandú", "x1", "7", "über"]
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(1, words))) for _ in range(count)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, documents, longest):
    rng = random.Random(longest)
    texts = made_up_texts(rng, 150, 60) + ODD_TEXTS
    texts += texts[:20]
    target = made_up_texts(rng, 10, 20) + [None]
    buckets = 50

    def features(text):
        words = plain_words(text)
        return [crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    raw, wanted = Counter(b for t in texts for b in features(t)), Counter(b for t in target for b in features(t))
    s_all, t_all = sum(raw.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((raw[b] + 1) * t_all))) for b in range(buckets)}
    expected = {}
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        expected[i] = [len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    pool = sorted((i for i, t in enumerate(texts) if len(plain_words(t)) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(pool[: 10 * len(pool) // 100], 1):
        expected[i][3] = rank
    docs = documents(texts, score=["x"] * len(texts), rank=["y"] * len(texts))
    found = resampling.resampled(docs, documents(target), buckets=buckets, longest=longest).collect()
    assert {row.doc_id: list(row[1:]) for row in found} == expected and len(found) == len(texts)


def test_resampling_of_empty_tables_and_null_ids(spark, documents):
    assert resampling.resampled(documents([]), documents(["a"])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b")], "doc_id long, text string")
    found = resampling.resampled(rows, documents([]), percent=100, least_words=1).collect()
    assert sorted(row.rank for row in found) == [1, 2] and all(row.score is not None for row in found)


def passages_by_brute_force(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        needle = plain_words(item)
        for i in range(max(1, len(needle) - size + 1) if needle else 0):
            window = needle[i : i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found |= {item_id} - {None}
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("window_bytes", [1 << 22, 400])
def test_passages_equal_brute_force(spark, documents, window_bytes):
    rng = random.Random(5)
    items = [(str(i), text) for i, text in enumerate(made_up_texts(rng, 12, 16))]
    items += [("3", "another text of item three"), (None, "no id but words"), ("20", None), ("21", "?!"), ("22", "ipsum"), ("23", items[0][1])]
    texts = made_up_texts(rng, 60, 80) + ODD_TEXTS + [f"Été «{items[4][1].upper()}» -- No ID, but WORDS", "x" + items[5][1] + "x"]
    texts += texts[-2:]
    table = spark.createDataFrame([(*item, "z") for item in items], "item_id string, text string, doc_id string")
    found = decontamination.benchmark_passages(documents(texts, item_ids=["x"] * len(texts)), table, size=4, window_bytes=window_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        count, hit, item_ids = passages_by_brute_force(texts[row.doc_id], items, 4)
        words = [i for p in row.passages for i in range(p.first_word, p.first_word + p.n_words)]
        assert (row.n_words, set(words), row.item_ids) == (count, hit, item_ids) and len(words) == len(hit)
        for p in row.passages:
            cut = texts[row.doc_id][p.start : p.end]
            assert plain_words(cut) == plain_words(texts[row.doc_id])[p.first_word : p.first_word + p.n_words] and WORD.match(cut[0].lower()) and WORD.match(cut[-1].lower())


def test_passages_of_empty_tables(spark, documents):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in decontamination.benchmark_passages(documents(["a b", None]), no_items).orderBy("doc_id").collect()] == [(0, 2, [], []), (1, 0, [], [])]
    assert decontamination.benchmark_passages(documents([]), no_items).count() == 0


def negatives_by_brute_force(rows, is_anchor):
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = set()
    for anchor in filter(is_anchor, whole):
        label, v = whole[anchor]
        scores = sorted((-product(v, w), i) for i, (_, w) in whole.items() if i != anchor and len(w) == len(v))
        for positive_score, positive in [(-s, i) for s, i in scores if whole[i][0] == label][:5]:
            close = [(i, -s) for s, i in scores if whole[i][0] != label and 80 * positive_score <= -100 * s <= 100 * positive_score]
            found |= {(anchor, positive, rank, i, positive_score, s) for rank, (i, s) in enumerate(close[:5], 1)}
    return found


@pytest.mark.parametrize("dims, size", [(8, 1.0), (13, 3000.0)])
def test_hard_negatives_equal_brute_force(spark, dims, size):
    rng = random.Random(dims)
    rows = [(i, [rng.uniform(-size, size) for _ in range(dims)], rng.choice([0, 0, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[i % 7][1], i % 3) for i in range(60)] + [(400, [0.0] * dims, 1), (410, [1.0] * 5, 1), (420, [0.9] * 5, 2), (421, [1.0] * 5, 1)]
    odd = [(500, None, 1), (510, [None] * dims, 1), (520, [float("nan")] * dims, 1), (530, [float("inf")] * dims, 0), (540, rows[0][1], None), (None, rows[0][1], 1), (550, [], 1), rows[0]]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, label int, planes string")
    expected = negatives_by_brute_force(rows, lambda i: i % 10 == 0)
    for blocks in ({}, {"anchor_block": 11, "candidate_block": 50}):
        found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **blocks).collect()
        assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 100
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
