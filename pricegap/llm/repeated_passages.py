"""Remove passages that occur earlier in the corpus, by prefix-free parsing.

A passage is a string of ``LENGTH`` bytes.  A rolling hash picks a trigger in
each passage: the smallest hash of its short substrings.  Successive passages
with one trigger form a phrase, so equal text is parsed into equal phrases
wherever it stands, and a corpus that repeats itself has few distinct ones.

The corpus order of suffixes, as far as this question needs it, follows from
sorting the phrases: by trigger, then by content, then by place.  A phrase seen
before repeats in whole.  Only where one trigger stands in different phrases,
at the ends of repeated stretches, are the phrases' own suffixes sorted too.

Rows that share a trigger, phrase or passage are thinned within each batch
before they are dealt out, so one very common line can't fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegap.llm.shingles import mix
from pricegap.llm.tables import stored

LENGTH = 100
TRIGGER = 40            # bytes hashed for a trigger
SEGMENT = 1 << 19       # passages of one text parsed at once
NOW, REPEATED, UNSURE = 0, 1, 2   # to be decided by all rows; known; needs its own suffixes

STEP = 0x5851F42D4C957F2D


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from 0, one for each byte of a segment."""
    factors = np.full(SEGMENT + LENGTH + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSE = _powers(STEP), _powers(pow(STEP, -1, 2 ** 64))
BYTE = mix(np.arange(1, 257, dtype=np.uint64))

PHRASE = "trigger bigint, phrase bigint, doc bigint, tag bigint, start bigint, n bigint, state int"
PASSAGE = "trigger bigint, passage bigint, doc bigint, tag bigint, start bigint, known boolean"


class Parse:
    """Hashes of every substring of one segment of text."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * POWERS[:len(data)], out=self.sums[1:])

    def hash(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * INVERSE[start] + (end - start).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        return mix((self.sums[length:] - self.sums[:-length]) * INVERSE[:len(self.sums) - length]
                   + np.uint64(length))

    def triggers(self) -> tuple[np.ndarray, np.ndarray]:
        """All trigger hashes, and for each passage the place of its trigger."""
        hashes = self.all_of(TRIGGER)
        low = np.uint64((1 << 20) - 1)  # the place, which also settles ties
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, have = LENGTH - TRIGGER + 1, 1
        while 2 * have <= width:
            least = np.minimum(least[:-have], least[have:])
            have *= 2
        least = np.minimum(least[:len(least) - (width - have)], least[width - have:])
        return hashes, (least & low).astype(np.int64)


def _segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined, or cut if long, into stretches to parse: the bytes, and for each
    text in it its index, its first byte there, and the start of that byte in the text."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SEGMENT):
            part = text[at:at + SEGMENT + LENGTH - 1]
            if size + len(part) > SEGMENT + LENGTH - 1:
                yield _joined(held)
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]):
    sizes = np.array([len(p) for _, _, p in held])
    return (np.frombuffer(b"".join(p for _, _, p in held), np.uint8), np.array([i for i, _, _ in held]),
            np.concatenate([[0], np.cumsum(sizes)]), np.array([at for _, at, _ in held]))


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Whether a row is the first with its keys, in the order given."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = np.empty(len(order), bool)
    first[order] = new
    return first


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.sort_values(["doc", "tag"], kind="stable")
        doc, tag = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        found = []
        for data, index, edges, at in _segments([t.encode() for t in batch["text"]]):
            parse = Parse(data)
            hashes, place = parse.triggers()
            inside = np.zeros(len(place) + 1, bool)
            for a, b in zip(edges[:-1], edges[1:]):
                inside[a:b - LENGTH + 1] = True
            # A phrase starts where the trigger changes or a text begins, and ends before the next.
            change = np.ones(len(place), bool)
            change[1:] = (place[1:] != place[:-1]) | ~inside[:-2]
            start = np.flatnonzero(change & inside[:-1])
            stop = np.flatnonzero(inside[:-1] & np.append(change[1:] | ~inside[1:-1], True)) + 1
            own = np.searchsorted(edges, start, side="right") - 1
            found.append((hashes[place[start]].view(np.int64),
                          parse.hash(start, stop + LENGTH - 1).view(np.int64),
                          doc[index[own]], tag[index[own]], at[own] + start - edges[own], stop - start))
        if not found:
            continue
        trigger, phrase, doc, tag, start, n = (np.concatenate(c) for c in zip(*found))
        state = np.where(_first_of_each(trigger, phrase), NOW, REPEATED)
        # Two phrases of a trigger tell the others that there are several; more needn't travel together.
        heads = np.flatnonzero(state == NOW)
        heads = heads[np.argsort(trigger[heads], kind="stable")]
        same = trigger[heads]
        third = np.zeros(len(heads), bool)
        third[2:] = same[2:] == same[:-2]
        state[heads[third]] = UNSURE
        trigger = np.where(state == NOW, trigger, mix((doc * 1315423911 + start).view(np.uint64)).view(np.int64))
        # Repeated phrases in a row make one stretch.
        go_on = np.zeros(len(doc), bool)
        go_on[1:] = ((state[1:] != NOW) & (state[1:] == state[:-1]) & (doc[1:] == doc[:-1])
                     & (tag[1:] == tag[:-1]) & (start[1:] == start[:-1] + n[:-1]))
        begin = np.flatnonzero(~go_on)
        yield pd.DataFrame({"trigger": trigger[begin], "phrase": phrase[begin], "doc": doc[begin],
                            "tag": tag[begin], "start": start[begin], "n": np.add.reduceat(n, begin),
                            "state": state[begin]})


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each passage of the unsure stretches, with its trigger."""
    for batch in batches:
        found = []
        for doc, tag, text, held in zip(batch["doc"], batch["tag"], batch["text"], batch["held"]):
            text = text.encode()
            for start, n in sorted((r["start"], r["n"]) for r in held):
                for at in range(start, start + n, SEGMENT):
                    parse = Parse(np.frombuffer(text, np.uint8)[at:min(at + SEGMENT, start + n) + LENGTH - 1])
                    hashes, place = parse.triggers()
                    found.append((hashes[place].view(np.int64), parse.all_of(LENGTH).view(np.int64),
                                  np.full(len(place), doc), np.full(len(place), tag), at + np.arange(len(place))))
        if not found:
            continue
        trigger, passage, doc, tag, start = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((start, tag, doc))
        trigger, passage, doc, tag, start = (c[order] for c in (trigger, passage, doc, tag, start))
        known = ~_first_of_each(trigger, passage)
        trigger = np.where(known, mix((doc * 1315423911 + start).view(np.uint64)).view(np.int64), trigger)
        yield pd.DataFrame({"trigger": trigger, "passage": passage, "doc": doc, "tag": tag,
                            "start": start, "known": known})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, held in zip(batch["doc_id"], batch["text"], batch["held"]):
            data = np.frombuffer(text.encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            if held is not None and len(held):
                at = np.array([(r["start"], r["start"] + r["n"] + LENGTH - 1) for r in held])
                np.add.at(depth, at[:, 0], 1)
                np.add.at(depth, at[:, 1], -1)
            gone = np.cumsum(depth)[:-1] > 0
            spans = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])) == 1)
            rows.append((doc_id, len(data), int(gone.sum()), len(spans), data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def _one_of_each(rows: DataFrame) -> DataFrame:
    """One row for each doc and tag.  Only rows that have an equal are dealt out with their text."""
    several = stored(rows.groupBy("doc", "tag").agg(F.count("*").alias("n")).filter("n > 1").drop("n"),
                     "passage-equals")
    return rows.join(several, ["doc", "tag"], "left_anti").unionByName(
        rows.join(several, ["doc", "tag"], "left_semi").dropDuplicates(["doc", "tag"]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of passages that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one.  Passages lie within one document, may overlap, and are judged on the
    input.  Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and
    kept_bytes (UTF-8, possibly cut within a character).  A null text is empty.
    A null doc_id comes after all others; equal rows count as one document and
    get one result each; different texts under one doc_id are ordered by hash.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tag"),
                       F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc"))
    usable = _one_of_each(rows.filter(F.octet_length("text") >= LENGTH).select("doc", "tag", "text"))

    same = Window.partitionBy("trigger")
    in_order = same.orderBy("phrase", "doc", "tag", "start")
    place = F.struct("doc", "tag", "start")
    before = F.lag(F.struct("phrase", place.alias("place"))).over(in_order)
    several = F.min("phrase").over(same) != F.max("phrase").over(same)
    parsed = usable.mapInPandas(_phrases, PHRASE).withColumn("before", before).withColumn("several", several)
    seen = (F.col("before.phrase") == F.col("phrase")) & (F.col("before.place") != place)
    state = (F.when(F.col("state") != NOW, F.col("state")).when(seen, REPEATED)
             .when(F.col("several"), UNSURE).otherwise(NOW))
    stretches = stored(parsed.select("doc", "tag", "start", "n", state.alias("state"))
                       .filter(F.col("state") != NOW), "passage-stretches")

    def held(stretch: DataFrame) -> DataFrame:
        """All stretches of a document, at most one for each of its bytes."""
        return stretch.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "n")).alias("held"))

    unsure = usable.join(held(stretches.filter(F.col("state") == UNSURE)), ["doc", "tag"])
    each = Window.partitionBy("trigger", "passage").orderBy("doc", "tag", "start")
    passages = unsure.mapInPandas(_passages, PASSAGE).withColumn("before", F.lag(place).over(each))
    repeated = stored(passages.filter(F.col("known") | (F.col("before") != place))
                      .select("doc", "tag", "start", F.lit(1).cast("long").alias("n")), "passage-repeats")

    all_ = stretches.filter(F.col("state") == REPEATED).select("doc", "tag", "start", "n").unionByName(repeated)
    done = rows.join(held(all_), ["doc", "tag"], "left").select(
        F.col("doc_id").cast("string").alias("doc_id"), "text", "held").mapInPandas(
        _remove, "doc_id string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary")
    return done.withColumn("doc_id", F.col("doc_id").cast("bigint"))
