"""Mine the phrases whose words occur together far more than apart.

Frequent phrases are found by sampling first.  A sample of the documents, held to a
lower threshold, proposes phrases.  One pass over all documents then counts every
phrase whose two shorter parts (without its last and without its first word) were
proposed: the proposed phrases and those just outside, their negative border.  If a
phrase outside turns out frequent, longer ones that contain it may have been missed.
A last pass counts those, and gives the frequent phrases their words.  A phrase that
it meets for the first time may be part of a longer one at once, so nothing stays open.

Until then phrases are counted by hash.  What was proposed or found frequent is kept as
bits of a filter of fixed size, however large the corpus.  Phrases that share a hash or
a bit only cost time: the last pass counts by text, and every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegap.llm.tables import stored

LONGEST = 4             # words of a phrase
ONE_IN = 4              # documents for each one of the sample
SLACK = 2.5             # how far the sample's threshold lies below the expected count
BITS = 1 << 27          # of the filter
CHUNK = 3_000_000       # characters counted at once
MIX = np.uint64(0x9E3779B97F4A7C15)

BREAK = b"\xff"         # marks the end of a piece; no text holds this byte
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def chunks_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of whole texts, a bounded number of characters at once.

    A-Z are lower-cased and every piece ends in a BREAK.
    """
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text.encode())
                size += len(text)
                if size >= CHUNK:
                    yield lang, words_of(held)
                    held, size = [], 0
            yield lang, words_of(held)


def words_of(texts: list[bytes]) -> list[bytes]:
    return (b"\n".join(texts) + b"\n").lower().translate(PIECE_ENDS).replace(BREAK, b" " + BREAK + b" ").split()


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has each key's bit."""
    place = keys % np.uint64(BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def collect_bits(keys: DataFrame) -> np.ndarray:
    """The filter that holds the column ``key``, as 64-bit words; its size doesn't depend on the rows."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [batch["word"].to_numpy(np.int32).tobytes()],
                                "bits": [batch["bits"].to_numpy(np.int64).tobytes()]})

    place = F.pmod("key", F.lit(BITS))
    words = keys.select(F.shiftright(place, 6).cast("int").alias("word"),
                        F.expr("shiftleft(1L, cast(pmod(key, 64) as int))").alias("bit"))
    bits = np.zeros(BITS // 64, np.uint64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).mapInPandas(
            pack, "words binary, bits binary").toLocalIterator():
        bits[np.frombuffer(row["words"], np.int32)] = np.frombuffer(row["bits"], np.uint64)
    return bits


def phrases_of(lang: str, words: list[bytes], longest: int, proposed: np.ndarray | None = None,
               counted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct phrases whose two shorter parts are ``proposed`` (None: all), length by length.

    Gives the number of words, each phrase's first position, key and count, and whether it is new: not counted
    by an earlier pass, which took the phrases whose parts are both in ``counted``.  New phrases may all be parts
    of longer ones.
    """
    codes, names = pd.factorize(np.array(words, object))
    hashes = pd.util.hash_array(names, categorize=False)
    seed = pd.util.hash_array(np.array([lang], object), categorize=False)
    at = np.flatnonzero(codes != codes[-1])  # the last word is a BREAK
    name = codes[at]
    held = np.full(len(codes) + 1, -1)  # the phrase that starts at each position
    before = np.empty(0, bool)
    for size in range(1, longest + 1):
        if not len(at):
            return
        _, first, own, counts = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
        start = at[first]
        keys = np.repeat(seed, len(first))
        for i in range(size):
            keys = (keys ^ (keys >> np.uint64(29))) * MIX + hashes[codes[start + i]]
        new = np.full(len(first), counted is None)
        if size > 1 and counted is not None:
            new = ~(before[held[start]] & before[held[start + 1]])
        yield size, start, keys, counts, new
        may = np.ones(len(first), bool) if proposed is None else holds(proposed, keys)
        if counted is not None:
            # A new phrase has no bit of its own there; one that it shares must not hide the longer ones.
            may, before = may | new, holds(counted, keys) & ~new
        held[:] = -1
        held[at[may[own]]] = own[may[own]]
        # A longer phrase starts where one part does, if the other starts at the next word.
        at = np.flatnonzero((held[:-1] >= 0) & (held[1:] >= 0))
        name = held[at] * len(first) + held[at + 1]


def often(docs: DataFrame, least: int, longest: int, proposed: np.ndarray | None = None) -> np.ndarray:
    """The filter of all phrases found ``least`` times or more, among those whose parts are ``proposed``."""
    shared = docs.sparkSession.sparkContext.broadcast(proposed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in chunks_of(batches):
            for _, _, keys, counts, _ in phrases_of(lang, words, longest, shared.value):
                yield pd.DataFrame({"key": keys.view(np.int64), "n": counts})

    counts = docs.mapInPandas(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return collect_bits(counts.filter(F.col("n") >= least))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and n of all phrases found ``least`` times or more; size 0 counts a language's words."""
    sample = docs.filter(F.pmod(F.xxhash64("text", "doc_id"), F.lit(ONE_IN)) == 0)
    proposed = often(sample, max(2, int(least / ONE_IN / SLACK)), LONGEST - 1)
    reached = often(docs, least, LONGEST, proposed)
    filters = docs.sparkSession.sparkContext.broadcast((proposed, reached))

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proposed, reached = filters.value
        both = proposed | reached
        for lang, words in chunks_of(batches):
            yield pd.DataFrame({"lang": lang, "phrase": [b""], "size": 0, "n": len(words) - words.count(BREAK)})
            for size, start, keys, counts, new in phrases_of(lang, words, LONGEST, both, proposed):
                named = new | holds(reached, keys)
                phrases = [b" ".join(words[i:i + size]) for i in start[named]]
                yield pd.DataFrame({"lang": lang, "phrase": phrases, "size": size, "n": counts[named]})

    counts = docs.mapInPandas(name, "lang string, phrase binary, size int, n bigint").groupBy(
        "lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= least) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def mine_collocations(docs: DataFrame, least: int = 30, best: int = 2000, absorbed: int = 80) -> DataFrame:
    """Each language's best phrases of two to four words: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has doc_id, text and lang.  Words are split by blanks and tabs after A-Z are lower-cased; phrases
    don't cross punctuation or lines.  ``a`` is how often the phrase occurs, ``least`` times at least.  It is
    cut where its two parts, found l and r times, belong together least, which gives its score, up to a
    million: floor(2000000 a / (l + r)).  A phrase is dropped if one longer phrase accounts for ``absorbed``
    percent of it.  ``n`` counts all words of the language.  Null languages are ``und``; null and empty texts
    hold no words.  Repeated rows count each time.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(frequent_phrases(texts, least), "phrases")
    wide = [F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")]

    found = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"),
                                             F.split("phrase", " ").alias("words"))
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice("words", 1, F.col("cut")), " "),
                             "right": F.array_join(F.slice("words", F.col("cut") + 1, LONGEST), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide[0], wide[1] + wide[2])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))

    starts = F.sequence(F.lit(1), F.lit(LONGEST - 1))
    inside = found.filter("size > 2").select("lang", "words", "size", F.col("a").alias("longer"),
                                             F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    inside = inside.select("lang", "words", "size", "longer", "part", F.explode(starts).alias("start")).filter(
        "start + part <= size + 1").select("lang", F.array_join(F.slice("words", F.col("start"), F.col("part")), " ")
                                           .alias("phrase"), "longer")
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(19,0)") < absorbed * wide[0]))

    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    totals = counts.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).join(
        F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l",
                                            "at.r", "n", "at.score")
