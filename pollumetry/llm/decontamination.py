"""Find benchmark questions and answers inside documents with an Aho-Corasick automaton over their word windows."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollumetry.llm.common import stored
from pollumetry.llm.words import PLAIN, SPACE, split_words

WINDOW_WORDS = 10
# Bytes of windows in one automaton, which takes about 60 times as much memory at most. More windows are searched in several passes.
WINDOW_BYTES = 1 << 22

FOUND = "doc_id long, text binary, n_words long, passages array<struct<first_word:int,n_words:int,start:int,end:int>>, item_ids array<string>"


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct run of ``size`` words (or all, if fewer) of ``items`` as ``window``, with the ``item_ids`` that hold it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = split_words(text.as_py())
                windows = {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
                yield pa.record_batch([pa.array([item_id.as_py()] * len(windows), pa.string()), pa.array(list(windows), pa.binary())], ["item_id", "window"])

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return rows.mapInArrow(cut, "item_id string, window binary").groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def build_automaton(windows: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton:
    """One automaton over all windows, each between spaces so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for window, item_ids in windows:
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, item_ids))
    automaton.make_automaton()
    return automaton


def matches(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """First and last word of every window that occurs in ``words``, and the items that hold one."""
    line = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return [], set()
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == SPACE)
    last = np.searchsorted(spaces, [end for end, _ in found]) - 1
    item_ids = {id(ids): ids for _, (_, ids) in found}
    return [(int(word) - size + 1, int(word)) for word, (_, (size, _)) in zip(last, found)], set().union(*item_ids.values())


def joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches of words with overlapping ones joined, in order."""
    whole: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if whole and first <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(last, whole[-1][1]))
        else:
            whole.append((first, last))
    return whole


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 ``text`` starts and ends, in characters."""
    in_word = np.frombuffer(text.translate(PLAIN), np.uint8) != SPACE
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    before = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    return before[edges[::2]], before[edges[1::2]]


def _search(found: DataFrame, windows: list[tuple[bytes, list[str]]]) -> DataFrame:
    """Add what one automaton finds to the passages and items found so far."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(windows)
        schema = None
        for batch in batches:
            schema = schema or batch.schema
            counts, passages, items = [], [], []
            for text, before, known in zip(batch["text"], batch["passages"], batch["item_ids"]):
                raw = text.as_py() or b""
                words = split_words(raw)
                new, item_ids = matches(automaton, words) if windows else ([], set())
                old = before.as_py()
                if new:
                    starts, ends = word_places(raw)
                    new += [(p["first_word"], p["first_word"] + p["n_words"] - 1) for p in old]
                    old = [{"first_word": a, "n_words": b - a + 1, "start": int(starts[a]), "end": int(ends[b])} for a, b in joined(new)]
                counts.append(len(words))
                passages.append(old)
                items.append(sorted(item_ids.union(known.as_py())))
            yield pa.record_batch(
                [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()), pa.array(passages, schema.field("passages").type), pa.array(items, schema.field("item_ids").type)],
                ["doc_id", "text", "n_words", "passages", "item_ids"],
            )

    return found.mapInArrow(scan, FOUND)


def benchmark_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Find every run of ``size`` words that a document shares with a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text`` (a row per question or answer; rows with the same id are one
    item). Case, punctuation and white space do not count. An item of fewer
    words is searched whole; one without words is never found. Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``passages`` (the words
    inside any occurrence as first word and word count, and as start and end
    characters of the original text, overlapping ones joined) and ``item_ids``
    (sorted as text). Null texts have no words; items without an id are found
    but not listed.

    Each text is scanned once per automaton, and one automaton holds
    ``window_bytes`` of windows, whatever the size of the benchmark.
    """
    windows = stored(item_windows(items, size), "benchmark-windows")
    volume = F.octet_length("window") + F.aggregate("item_ids", F.lit(0), lambda total, item: total + F.octet_length(item))
    passes = -(-(windows.agg(F.sum(volume)).first()[0] or 1) // window_bytes)
    kind = "array<struct<first_word:int,n_words:int,start:int,end:int>>"
    found = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(kind).alias("passages"), F.array().cast("array<string>").alias("item_ids"),
    )
    for part in range(passes):
        part_windows = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part)
        found = _search(found, [(bytes(row.window), row.item_ids) for row in part_windows.collect()])
        if part + 1 < passes:
            found = stored(found, "benchmark-passages")
    return found.drop("text")
