"""Pack documents into training sequences of a fixed length.

Each document is cut into full windows and one rest, so what has to be packed
is described by a histogram of piece lengths, which is small whatever the size
of the corpus.  ``plan_windows`` enumerates shallow combinations of lengths that
fill a window exactly, solves how often to repeat each by non-negative least
squares against the histogram, rounds down, and packs what remains greedily.
The plan says where the n-th piece of a length goes; numbering the pieces of
each length is the only work over the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
STEPS = 1500
CACHE_WORDS = 1_000_000
MARK = "\x1e"

PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
         "part int, nth bigint")


class WordIds:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    The vocabulary's tokens never cross white space, so a text's ids are those
    of its words in turn, and each distinct word is encoded once.  ``CACHE_WORDS``
    bounds memory only; words beyond it are encoded every time they occur.
    """
    loaded: dict[str, "WordIds"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {"": b""}

    @classmethod
    def of(cls, path: str) -> "WordIds":
        """One instance for each worker process."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self.known))
        if not new:
            return b"".join(map(self.known.__getitem__, words))
        if MARK in text:
            found = {w: self._ids(w).tobytes() for w in new}
        else:  # one call for all new words, a mark between each two
            ids = self._ids(f" {MARK} ".join(new))
            ends = np.flatnonzero(ids == self.mark)
            data = ids.tobytes()
            found = {w: data[4 * a:4 * b] for w, a, b in
                     zip(new, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True)}
        if len(self.known) + len(found) <= CACHE_WORDS:
            self.known.update(found)
            return b"".join(map(self.known.__getitem__, words))
        return b"".join([found[w] if w in found else self.known[w] for w in words])


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Tokenize each text and cut it into full windows and a rest.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32, doc_tokens, and with ``with_ids`` the ids themselves as bytes.
    Each document ends with id 1; a null or empty text is that id alone.
    ``part`` and ``nth`` number the pieces of a length within each partition;
    store the result before using them, since they depend on the partitioning.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = WordIds.of(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part, seen[length],
                                 *([piece] if with_ids else [])))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = PIECE + (", ids binary" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    # As a nullable column doc_id would turn into floating point in pandas.
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        cut, schema.replace("doc_id bigint", "doc_id string"))
    return pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def combinations(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ways to fill a window with one length repeated and at most one other
    length once: arrays of the repeated length, its count, and the other (0: none)."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    there[0] = True
    many = [np.arange(1, window // a + 1) for a in lengths]
    first = np.repeat(lengths, [len(m) for m in many])
    times = np.concatenate([*many, np.empty(0, int)]).astype(int)
    other = window - first * times
    keep = there[other] & (other != first) & ((times > 1) | (other < first))
    return first[keep], times[keep], other[keep]


def solve_repeats(histogram: np.ndarray, first: np.ndarray, times: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient steps: how
    often to use each combination so that together they use up the histogram."""
    size = len(histogram)
    norm = np.sqrt(times ** 2 + (other > 0))
    target = histogram.astype(float)
    target[0] = 0

    def used(x):
        y = np.bincount(first, times * x / norm, size) + np.bincount(other, x / norm, size)
        y[0] = 0
        return y

    def back(y):
        return (times * y[first] + np.where(other > 0, y[other], 0)) / norm

    probe = np.ones(len(first))
    for _ in range(30):
        probe = back(used(probe))
        steep = np.linalg.norm(probe)
        probe /= steep
    x = ahead = np.zeros(len(first))
    pace = 1.0
    for _ in range(STEPS):
        new = np.maximum(0, ahead - back(used(ahead) - target) / (1.05 * steep))
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x / norm


def pack_rest(left: dict[int, int], window: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack what the combinations leave: longest pieces first, each into the
    fullest open windows that still take it.  Windows with equal contents are
    handled together, so the work follows the number of lengths, not of pieces."""
    open_: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            space = min((s for s in open_ if s >= length), default=None)
            if space is None:
                each = min(window // length, n)
                count, held = n // each, []
                space = window
            else:
                count, held = open_[space].pop()
                each = min(space // length, max(1, n // count))
                fill = min(count, n // each)
                if count > fill:
                    open_[space].append((count - fill, held))
                if not open_[space]:
                    del open_[space]
                count = fill
            n -= each * count
            open_.setdefault(space - each * length, []).append((count, [*held, (length, each)]))
    return [group for groups in open_.values() for group in groups]


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> pd.DataFrame:
    """Where pieces go, from the number of pieces of each length.

    One row per run of pieces of a length: from number ``first`` on, each
    ``each`` successive pieces share a sequence, counted from ``sequence``, and
    lie there from ``offset`` on.
    """
    left = {k: v for k, v in histogram.items() if v}
    chosen = []
    if left:
        counts = np.zeros(window + 1, np.int64)
        counts[list(left)] = list(left.values())
        ways = combinations(np.array(sorted(left)), window)
        if len(ways[0]):
            repeats = np.floor(solve_repeats(counts, *ways) + 1e-6).astype(np.int64)
            for i in np.argsort(-repeats, kind="stable"):
                a, k, b = (int(w[i]) for w in ways)
                count = min(int(repeats[i]), left[a] // k, left[b] if b else left[a])
                if count > 0:
                    chosen.append((count, [(a, k)] + [(b, 1)] * (b > 0)))
                    left[a] -= k * count
                    if b:
                        left[b] -= count
        chosen += pack_rest({k: v for k, v in left.items() if v}, window)
    rows, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, held in chosen:
        offset = 0
        for length, each in held:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * count
            offset += each * length
        sequence += count
    return pd.DataFrame(sorted(rows), columns=["length", "first", "each", "sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of ``cut_documents``."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(histogram, window)  # a few thousand rows, by the window's length alone
    span = 1 << 48
    keys = (plan["length"] * span + plan["first"]).to_numpy()
    first, each, sequence, offset = (plan[c].to_numpy() for c in ("first", "each", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            run = np.searchsorted(keys, length * span + number, side="right") - 1
            nth = number - first[run]
            yield batch.drop(columns="number").assign(
                sequence_id=sequence[run] + nth // each[run], offset=offset[run] + nth % each[run] * length)

    before = counts.select("part", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn(
        "number", F.col("before") + F.col("nth")).drop("part", "nth", "before")
    numbered = numbered.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = ", ".join(f"{c} {kind}" for c, kind in numbered.dtypes if c != "number")
    placed = numbered.mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")
    return placed.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
