"""N-best encoding and exact decoding with the vocabulary of a SentencePiece model.

Every way to cut a text into pieces is a path through a lattice. A forward
Viterbi pass gives the best score up to each position. Those scores are exact
heuristics for an A* search backwards from the end, which then completes paths
in order of their total score.
"""

from __future__ import annotations

import gc
import heapq
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

NBEST = 4
SPACE = "▁"
REMEMBERED_WORDS, LONGEST_REMEMBERED = 400_000, 64
# Pieces up to this many characters are looked up together.
SHORT = 4
# Documents returned at a time, and bytes of text after which fewer are.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1000, 1 << 22
CHANGES = "array<array<struct<at:int,removed:int,piece_ids:binary>>>"
# Runs of letters or of other characters, each after any spaces; superscript digits go with the others.
STRETCHES = re.compile(f"\n|{SPACE}*[^\\W\\d_²³¹]+|{SPACE}*(?:[^{SPACE}\n\\w]|[\\d_²³¹])+|{SPACE}+")


class PieceLattice:
    """Segmentations under a vocabulary whose pieces are weighted by their rank.

    A merge vocabulary stores ranks, not probabilities, so a piece of rank r
    has a log probability that falls as 1 / (r + 1) (Zipf's law), over all
    pieces. Characters without a piece are spelt in byte pieces of the last rank.
    """

    def __init__(self, model: bytes, nbest: int = NBEST):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        ids = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        total = math.log(sum(1 / (rank + 1) for rank in range(size)))
        self.nbest = nbest
        self.pieces = {vocabulary.id_to_piece(i): (-math.log(1 + rank) - total, (i,)) for rank, i in enumerate(sorted(ids, key=lambda i: (-vocabulary.get_score(i), i)))}
        # Beginnings of pieces that are none themselves; a string that is neither cannot grow into a piece.
        self.started: dict[str, tuple | None] = {piece[:end]: None for piece in self.pieces for end in range(1, len(piece))} | self.pieces
        self.byte_score = -math.log(size) - total
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: piece.replace(SPACE, " ").encode() for piece, (_, (i,)) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # Pieces are a run of spaces, or letters or other characters after at most one space, and never hold a line
        # feed. The lattice then falls apart wherever one kind follows the other.
        self.words = STRETCHES if all(STRETCHES.fullmatch(piece) for piece in self.pieces) else re.compile(r"(?s).+")
        self.short: dict[str, tuple[list[tuple[int, float, tuple[int, ...]]], bool]] = {}
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.others: dict[str, list[tuple[float, bytes]]] = {}

    def spelt(self, character: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of the byte pieces for a character that has no piece."""
        ids = tuple(self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass"))
        return self.byte_score * len(ids), ids

    def pieces_from(self, word: str, start: int) -> Iterator[tuple[int, tuple[float, tuple[int, ...]]]]:
        """End, score and ids of each piece at a position; a character without a piece is spelt."""
        yield start + 1, self.pieces.get(word[start]) or self.spelt(word[start])
        for end in range(start + 2, len(word) + 1):
            found = self.started.get(word[start:end], 0)
            if found == 0:
                return
            if found:
                yield end, found

    def edges(self, word: str) -> tuple[list[float], list[list[tuple[float, int, float, tuple[int, ...]]]]]:
        """Forward Viterbi pass: the best score up to each position, and all edges into it as (best total, start, score, ids)."""
        size = len(word)
        best: list[float] = [0.0] * (size + 1)
        into: list[list[tuple[float, int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            if start:
                best[start] = max(into[start])[0]
            for end, found in self.pieces_from(word, start):
                into[end].append((best[start] + found[0], start, *found))
        if size:
            best[size] = max(into[size])[0]
        return best, into

    def short_pieces(self, letters: str) -> tuple[list[tuple[int, float, tuple[int, ...]]], bool]:
        """Length, score and ids of the pieces that ``letters`` start with, and whether longer pieces may follow."""
        found = [(end, *piece) for end, piece in self.pieces_from(letters, 0)], len(letters) == SHORT and letters in self.started
        if len(self.short) > REMEMBERED_WORDS:
            self.short.clear()
        self.short[letters] = found
        return found

    def best_path(self, word: str) -> tuple[bytes, float, float]:
        """Ids and score of the best segmentation, and how much less the second best scores.

        The second best path joins the best one for good at some position, by
        the best of the other edges into it; so the two best edges into each
        position are enough.
        """
        size, short, get = len(word), self.short, self.started.get
        best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        back: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        for start in range(size):
            before, letters = best[start], word[start : start + SHORT]
            found = short.get(letters) or self.short_pieces(letters)
            for length, score, ids in found[0]:
                total, end = before + score, start + length
                if total > best[end]:
                    second[end], best[end], back[end] = best[end], total, (start, ids)
                elif total > second[end]:
                    second[end] = total
            if found[1]:
                for end in range(start + SHORT + 1, size + 1):
                    piece = get(word[start:end], 0)
                    if piece:
                        total = before + piece[0]
                        if total > best[end]:
                            second[end], best[end], back[end] = best[end], total, (start, piece[1])
                        elif total > second[end]:
                            second[end] = total
                    elif piece == 0:
                        break
        at, ids, gap = size, [], math.inf
        while at:
            gap = min(gap, best[at] - second[at])
            at, part = back[at]
            ids.append(part)
        return array("I", [i for part in reversed(ids) for i in part]).tobytes(), best[size], gap

    def next_paths(self, word: str, first: bytes) -> list[tuple[float, bytes]]:
        """The next segmentations after the ``first``, as (how much less they score, ids): A* from the end with exact forward scores."""
        best, into = self.edges(word)
        # An entry stands for all paths that end alike: (minus the best total of any of them, position, score from there
        # on, its number, ids from there on as nested pairs).
        waiting: list[tuple] = [(-best[-1], len(word), 0.0, 0, None)]
        pushed = 0
        found: list[tuple[float, bytes]] = []
        while waiting and len(found) < self.nbest:
            _, at, after, _, path = heapq.heappop(waiting)
            if not at:
                ids = array("I")
                while path:
                    part, path = path
                    ids.extend(part)
                found.append((max(0.0, best[-1] - after), ids.tobytes()))
            for total, start, score, part in into[at]:
                pushed += 1
                heapq.heappush(waiting, (-(total + after), start, score + after, pushed, (part, path)))
        return [other for other in found if other[1] != first][: self.nbest - 1]

    def looked_up(self, word: str) -> tuple[bytes, float, float]:
        """``best_path`` of a word not met lately, remembered unless it is very long."""
        found = self.best_path(word)
        if len(word) <= LONGEST_REMEMBERED:
            self.known[word] = found
        return found

    def other_paths(self, word: str, first: bytes) -> list[tuple[float, bytes]]:
        """``next_paths`` of a word, remembered unless it is very long."""
        found = self.others.get(word)
        if found is None:
            found = self.next_paths(word, first)
            if len(word) <= LONGEST_REMEMBERED:
                self.others[word] = found
        return found

    def encode(self, text: str) -> tuple[bytes, list[float], list[list[tuple[int, int, bytes]]]]:
        """Piece ids of the best segmentation (32-bit integers), the scores of the ``nbest`` best ones, and how those after the best differ from it.

        A further segmentation of the whole text differs from the best one in
        some stretches; only those that lose least by it can matter. Each
        difference is (place in the best ids, ids replaced there, new ids).
        """
        if not text:
            return b"", [0.0], []
        for memory in (self.known, self.others):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        get, look_up = self.known.get, self.looked_up
        ids, scores, gaps = zip(*[get(word) or look_up(word) for word in words])
        total = sum(scores)
        # Segmentations as (how much less they score, the stretches that differ with their ids).
        ranked: list[tuple[float, tuple[tuple[int, bytes], ...]]] = [(0.0, ())]
        for place in heapq.nsmallest(self.nbest - 1, range(len(words)), key=gaps.__getitem__):
            if gaps[place] < math.inf:
                others = self.other_paths(words[place], ids[place])
                ranked = heapq.nsmallest(self.nbest, ranked + [(a + b, (*changed, (place, other))) for a, changed in ranked for b, other in others])
        at = {place: sum(map(len, ids[:place])) // 4 for place in {place for _, changed in ranked for place, _ in changed}}
        changes = [[(at[place], len(ids[place]) // 4, other) for place, other in sorted(changed)] for _, changed in ranked[1:]]
        return b"".join(ids), [total - less for less, _ in ranked], changes

    def decode(self, ids: bytes) -> str:
        """The text that piece ids stand for; exact, including all white space."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def worker_lattice(model: bytes, nbest: int) -> PieceLattice:
    """The lattice of this Python process; its remembered words serve all tasks that run there."""
    return PieceLattice(model, nbest)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``ROWS_AT_ONCE`` rows that end once they have ``BYTES_AT_ONCE`` of text."""
    first = size = 0
    for i, text in enumerate(batch["text"]):
        size += text.as_buffer().size if text.is_valid else 0
        if size >= BYTES_AT_ONCE or i + 1 - first == ROWS_AT_ONCE:
            yield batch.slice(first, i + 1 - first)
            first, size = i + 1, 0
    if first < len(batch):
        yield batch.slice(first)


def encoded(docs: DataFrame, model_file: str, nbest: int = NBEST) -> DataFrame:
    """Add the ``nbest`` best segmentations to documents.

    ``piece_ids`` (binary, 32-bit ids) is the best one and ``scores`` has the
    score of each, the best first. ``changes`` has, for each segmentation after
    the best, the stretches in which it differs: from id ``at`` on, ``removed``
    ids give way to ``piece_ids``. ``further_ids`` puts them together.
    ``restored`` says whether the best ids decode to exactly the text. Null
    texts give null; empty texts have no pieces and the single score 0.
    Columns of those names that ``docs`` may already have are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    kinds = {"piece_ids": "binary", "scores": "array<double>", "changes": CHANGES, "restored": "boolean"}
    docs = docs.drop(*kinds)
    change = pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("piece_ids", pa.binary())])
    types = (pa.binary(), pa.list_(pa.float64()), pa.list_(pa.list_(change)), pa.bool_())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = worker_lattice(shared.value, nbest)

        def row(text: str | None) -> tuple:
            if text is None:
                return None, None, None, None
            ids, scores, changes = lattice.encode(text)
            return ids, scores, [[dict(zip(("at", "removed", "piece_ids"), c)) for c in one] for one in changes], lattice.decode(ids) == text

        gc.disable()  # The many remembered words hold no cycles, and searching them for some takes a tenth of the time.
        try:
            for batch in batches:
                for rows in slices(batch):
                    columns = zip(*[row(text.as_py()) for text in rows["text"]])
                    yield pa.record_batch([*rows.columns, *map(pa.array, columns, types)], [*rows.schema.names, *kinds])
        finally:
            gc.enable()

    return docs.mapInArrow(cut, docs.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]).schema)


def further_ids() -> Column:
    """The whole ids of each segmentation after the best, from ``piece_ids`` and ``changes``."""

    def changed(ids: Column, change: Column) -> Column:
        cut = lambda start, length: F.substring(ids, start, length)
        rest = (change["at"] + change["removed"]) * 4
        return F.concat(cut(F.lit(1), change["at"] * 4), change["piece_ids"], cut(rest + 1, F.octet_length(ids) - rest))

    # From the last change to the first, so that earlier places stay where they are.
    return F.transform("changes", lambda one: F.aggregate(F.reverse(one), F.col("piece_ids"), changed))


def decoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    docs = docs.drop("decoded")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = worker_lattice(shared.value, NBEST)
        for batch in batches:
            texts = [None if (ids := cell.as_py()) is None else lattice.decode(ids) for cell in batch["piece_ids"]]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(joined, docs.select("*", F.lit(None).cast("string").alias("decoded")).schema)
