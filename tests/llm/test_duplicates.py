"""Exact, near and line duplicates against brute force over small made-up texts."""

import hashlib
import random

import pytest

from pollumetry.llm import lines, simhash
from pollumetry.llm.common import components
from pollumetry.llm.exact import exact_duplicates
from pollumetry.llm.lines import MAX_EDITS, segment_keys, within_edits, without_repeated_lines


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def edited(text, edits, rng):
    letters = list(text)
    for _ in range(edits):
        i = rng.randrange(len(letters) + 1)
        kind = rng.randrange(3)
        if kind == 0 or i == len(letters):
            letters.insert(i, rng.choice("abc"))
        elif kind == 1:
            letters.pop(i)
        else:
            letters[i] = rng.choice("abc")
    return "".join(letters)


def test_banded_distance_equals_full_table():
    rng = random.Random(1)
    pairs = [(a := "".join(rng.choices("ab", k=rng.randrange(14))), edited(a, rng.randrange(5), rng)) for _ in range(3000)]
    assert within_edits(pairs).tolist() == [edit_distance(*pair) <= MAX_EDITS for pair in pairs]


def test_lines_within_threshold_share_a_segment_key():
    rng = random.Random(2)
    for _ in range(300):
        a = "".join(rng.choices("abcdefgh", k=rng.randrange(40, 60)))
        b = edited(a, MAX_EDITS, rng)
        numbers, keys = segment_keys([a, b])
        assert set(keys[numbers == 0]) & set(keys[numbers == 1])


def brute_components(items, near):
    label = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if near(items[i], items[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_only_first_of_close_lines_stays(documents):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh ", k=60)).strip().ljust(50, "x") for _ in range(6)]
    # Over a hundred variants of one line fill several blocks of its segment keys.
    texts = ["\n".join(["short line", edited(rng.choice(base), rng.randrange(3), rng), rng.choice(base)]) for _ in range(40)]
    texts += [edited(base[0], 1 + i % 2, rng) for i in range(120)] + ["", None, "x" * 3000 + "\n" + "x" * 3000]
    every = [(i, j, line.strip()) for i, text in enumerate(texts) for j, line in enumerate((text or "").split("\n"))]
    compared = [row for row in every if row[2]]
    # Lines under the least length repeat only if they are equal.
    label = brute_components([line for _, _, line in compared], lambda a, b: a == b or lines.LEAST_CHARS <= min(len(a), len(b)) and len(a) < 100 and edit_distance(a, b) <= MAX_EDITS)
    gone = {compared[k][:2] for k in range(len(compared)) if label[k] != k}
    result = {row.doc_id: row for row in without_repeated_lines(documents(texts, removed_lines=["old"] * len(texts))).collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        expected = None if text is None else "\n".join(line for j, line in enumerate(text.split("\n")) if (i, j) not in gone)
        assert result[i].text == expected
        assert result[i].removed_lines == sum(row == i for row, _ in gone)


def test_short_lines_repeat_only_if_equal(documents):
    texts = ["Summary\n\nfirst", " Summary \n\nsecond\n-\n-", "Summary\n\nfirst", "summary\n-"]
    rows = without_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [(row.text, row.removed_lines) for row in rows] == [("Summary\n\nfirst", 0), ("\nsecond\n-", 2), ("", 2), ("summary", 1)]


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    # A crowded group around one fingerprint, pairs, chains and strangers.
    centre = rng.getrandbits(64)
    bits = {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(60)} | {0, 3, 15, 1 << 63}
    bits |= {rng.getrandbits(64) for _ in range(50)}
    near = [value ^ 1 << rng.randrange(64) for value in sorted(bits)[::7]]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in bits | set(near)})
    frame = spark.createDataFrame([(v,) for v in values], "bits long")
    found = {row.node: row.component for row in components(simhash.fingerprint_links(frame)).collect()}
    label = brute_components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert [found.get(v, v) for v in values] == [values[k] for k in label]


def test_near_duplicate_documents(documents):
    text = " ".join(f"word{i}" for i in range(400))
    rows = simhash.near_duplicates(documents([text, None, text.upper(), "", "other words here", " \n"], component_id=["x"] * 6)).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, 1, 0, 1, 4, 1]
    assert rows[1].fingerprint == "0" * 16
    assert simhash.near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("cells", [64 * 4, 1 << 26])
def test_exact_duplicates(documents, cells):
    texts = ["a b", "ab", "a  b", None, "", " \t\x0b", "c", "a b", *["same text"] * 30]
    rows = {row.doc_id: row for row in exact_duplicates(documents(texts, hash=["x"] * len(texts)), cells).collect()}
    plain = ["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r") for text in texts]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(group), keep == i)
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(documents([]), cells).collect() == []
