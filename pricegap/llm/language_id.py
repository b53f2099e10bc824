"""Tell the language of texts by how well character models of each language predict them.

A model gives the probability of a character after the three before it, by interpolated
Kneser-Ney smoothing: what a longer context doesn't know comes from a shorter one,
where a sequence counts by the number of different characters it follows.  The
language whose model needs the fewest bits a character wins.

All languages share one table for each sequence length: hashes in order, with one row
of log probabilities, one column a language.  So a position costs one lookup, whatever
the number of languages.

How sure a prediction is depends on its distance from the second language and on how
well the winner predicts the text.  Labelled texts calibrate this, judged once with
all languages and once without their own, as texts of an unknown language would be.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.llm.tables import stored

ORDER = 4               # characters of the longest sequence; four of 16 bits make one key
DOCUMENTS = 3_000       # labelled documents a language that the models learn from, about
CHECKED = 500           # further ones a language that calibrate the scores, about
SEQUENCES = 2_000_000   # most frequent sequences that are kept, over all languages
FOREIGN = 0.1           # share of texts in unknown languages that the scores allow for
CHUNK = 1 << 18         # characters scored at once
SPACE = 32
ODD = np.uint64(0x9E3779B97F4A7C15)
LN2 = np.float32(np.log(2))


@cache
def character_codes() -> tuple[np.ndarray, np.ndarray]:
    """For each character its lower-case code (SPACE for all but letters and marks), and whether it is a letter.

    Codes have 16 bits, so letters of rare scripts beyond them share codes.
    """
    codes, letter = np.full(sys.maxunicode + 1, SPACE, np.uint16), np.zeros(sys.maxunicode + 1, bool)
    for i in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(i))[0]
        if kind in "LM":
            lower = ord(chr(i).lower()[0])
            codes[i], letter[i] = lower if lower < 0x10000 else 0xE000 + lower % 0x1900, kind == "L"
    return codes, letter


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all texts in one array, where each text starts, and whether it has a letter.

    Every run of other characters becomes one space, and so do both ends of a text.
    """
    codes, letter = character_codes()
    raw = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    start = np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])
    found = codes[raw]
    keep = np.append(True, (found[1:] != SPACE) | (found[:-1] != SPACE))
    keep[start] = True
    return found[keep], np.cumsum(keep)[start] - 1, np.logical_or.reduceat(letter[raw], start)


def sequences(codes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of the ORDER characters that end at each position, and how many of them its text has."""
    keys = np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        keys[back:] |= codes[:len(codes) - back].astype(np.uint64) << np.uint64(16 * back)
    reach = np.arange(len(codes)) - np.repeat(start, np.diff(np.append(start, len(codes)))) + 1
    return keys, np.minimum(reach, ORDER)


def last(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * size) - 1)


class Table:
    """Rows found by key: the keys' hashes in order, and where those with each leading bits begin."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        hashes = keys * ODD  # an odd factor keeps keys apart
        order = np.argsort(hashes)
        self.hashes, self.rows = np.append(hashes[order], np.uint64(2 ** 64 - 1)), rows[order].astype(np.float32)
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        self.begin = np.searchsorted(hashes[order] >> self.shift, np.arange((1 << (64 - int(self.shift))) + 1))
        self.most = int(np.diff(self.begin).max())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it has none."""
        hashes = keys * ODD
        at = self.begin[hashes >> self.shift]
        row = np.where(self.hashes[at] == hashes, at, -1)
        open_ = np.flatnonzero((row < 0) & (self.hashes[at] < hashes))
        for _ in range(self.most - 1):
            if not len(open_):
                break
            at[open_] += 1
            found = self.hashes[at[open_]]
            hit = found == hashes[open_]
            row[open_[hit]] = at[open_[hit]]
            open_ = open_[found < hashes[open_]]
        return np.where(row < len(self.rows), row, -1)


class Models:
    """Kneser-Ney models of all languages, from counts of the longest sequences."""

    def __init__(self, languages: list[str], lang: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.languages = languages
        names, at = np.unique(keys, return_inverse=True)
        n = np.zeros((len(names), len(languages)))
        n[at, lang] = counts
        levels = []
        for size in range(ORDER, 0, -1):
            levels.append((size, names, n))
            shorter, at = np.unique(last(names, size - 1), return_inverse=True)
            after = np.zeros((len(shorter), len(languages)))
            np.add.at(after, at, n > 0)
            names, n = shorter, after
        self.tables, self.contexts = {}, {}
        below = np.full((1, len(languages)), 1 / (len(levels[-1][1]) + 1))  # every character alike, and unknown ones
        names_below = np.zeros(1, np.uint64)
        for size, names, n in reversed(levels):
            once, twice = (n == 1).sum(0), (n == 2).sum(0)
            cut = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
            context, at = np.unique(names >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(context), len(languages)))
            np.add.at(total, at, n)
            np.add.at(kinds, at, n > 0)
            left = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1)
            less = below[np.searchsorted(names_below, last(names, size - 1))]
            p = np.maximum(n - cut, 0) / np.maximum(total, 1)[at] + left[at] * less
            self.tables[size], self.contexts[size] = Table(names, np.log2(p)), Table(context, np.log2(left))
            below, names_below = p, names
        self.unknown = np.log2(1 / (len(levels[-1][1]) + 1))

    def bits(self, keys: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for each position."""
        out = np.zeros((len(keys), len(self.languages)), np.float32)
        open_ = np.arange(len(keys))
        for size in range(ORDER, 0, -1):
            now = reach[open_] >= size
            turn, later = open_[now], open_[~now]
            row = self.tables[size].find(last(keys[turn], size))
            hit = row >= 0
            out[turn[hit]] -= self.tables[size].rows[row[hit]]
            missed = turn[~hit]
            context = self.contexts[size].find(last(keys[missed], size) >> np.uint64(16))
            known = context >= 0
            out[missed[known]] -= self.contexts[size].rows[context[known]]
            open_ = np.concatenate([later, missed])
        out[open_] -= np.float32(self.unknown)
        return out

    def needs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's bits a character by every language's model, and whether it has a letter."""
        codes, start, letters = encode(texts)
        keys, reach = sequences(codes, start)
        total = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), np.diff(np.append(start, len(codes))))
        for at in range(0, len(codes), CHUNK):
            own = owner[at:at + CHUNK]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[first]] += np.add.reduceat(self.bits(keys[at:at + CHUNK], reach[at:at + CHUNK]), first)
        return total / np.diff(np.append(start, len(codes)))[:, None], letters


def evidence(needs: np.ndarray) -> np.ndarray:
    """What a score depends on: one, the winner's lead in bits a character, and its own need."""
    order = np.sort(needs, axis=1)
    lead = order[:, 1] - order[:, 0] if needs.shape[1] > 1 else np.zeros(len(needs))
    return np.column_stack([np.ones(len(needs)), np.minimum(lead, 4), np.minimum(order[:, 0], 16)])


def sureness(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def calibrate(needs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Weights of the evidence, by logistic regression over texts whose language is number ``own``."""
    right = needs.argmin(1) == own
    x, y, importance = evidence(needs), right.astype(float), np.full(len(own), 1 - FOREIGN)
    if needs.shape[1] > 1:
        foreign = needs[np.arange(needs.shape[1]) != own[:, None]].reshape(len(own), -1)
        x = np.concatenate([x, evidence(foreign)])
        y = np.append(y, np.zeros(len(own)))
        importance = np.append(importance, np.full(len(own), FOREIGN))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = sureness(weights, x)
        slope = x.T @ (importance * (y - p)) - 0.01 * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def split_texts(texts: list[str]) -> Iterator[slice]:
    """Runs of texts with a bounded number of characters; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > 4 * CHUNK:
            yield slice(first, i)
            first, size = i, 0
        size += len(text) + 2
    if texts:
        yield slice(first, len(texts))


def learn(labelled: DataFrame) -> tuple[Models, np.ndarray] | None:
    """Models and calibration from text and lang, or None without a text to learn from."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*(F.lit(v) for lang in languages for v in
                                        (lang, (DOCUMENTS + CHECKED) / sizes[lang]))), F.col("lang"))
    # One hash deals the documents: the lowest ones calibrate, the next ones teach.
    draw = F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_000)) / 1_000_000
    chosen = stored(labelled.withColumn("draw", draw / F.least(share, F.lit(1.0))).filter("draw < 1"), "language-sample")
    part = CHECKED / (DOCUMENTS + CHECKED)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for some in split_texts(texts):
                    codes, start, _ = encode(texts[some])
                    keys, reach = sequences(codes, start)
                    names, n = np.unique(keys[reach == ORDER], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "sequence": names.view(np.int64), "n": n})

    teaching = chosen.filter(F.col("draw") >= part)
    counts = teaching.mapInPandas(count, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "lang", "sequence").limit(SEQUENCES).toPandas()
    if counts.empty:
        return None
    languages = sorted(set(counts["lang"]))
    number = {lang: i for i, lang in enumerate(languages)}
    models = Models(languages, counts["lang"].map(number).to_numpy(), counts["sequence"].to_numpy(np.int64).view(np.uint64),
                    counts["n"].to_numpy())
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for some in split_texts(texts):
                needs, letters = shared.value.needs(texts[some])
                yield pd.DataFrame({"lang": batch["lang"].iloc[some], "needs": list(needs)})[letters]

    checked = chosen.filter((F.col("draw") < part) & F.col("lang").isin(languages)).mapInPandas(
        judge, "lang string, needs array<double>").toPandas()
    if checked.empty:
        return models, np.array([0.0, 1.0, 0.0])
    return models, calibrate(np.stack(checked["needs"]), checked["lang"].map(number).to_numpy())


def identify_languages(docs: DataFrame, teaches: Column) -> DataFrame:
    """The language of every text: all columns of ``docs`` as ``document``, lang_pred, score and accepted.

    The models learn from texts with a language for which ``teaches`` holds, from about DOCUMENTS of each
    language; predictions only read the text.  ``score`` (0 to 1) is how likely the prediction is right, and
    ``accepted`` says whether that is more likely than not.  A text without a letter, or null, is ``und`` with
    score 0, and so is every text if there is nothing to learn from.  Equal texts are judged alike.
    """
    labelled = docs.filter(teaches & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    learned = docs.sparkSession.sparkContext.broadcast(learn(labelled))

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        texts = text.fillna("").tolist()
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        if learned.value:
            models, weights = learned.value
            for some in split_texts(texts):
                needs, letters = models.needs(texts[some])
                names[some] = np.where(letters, np.array(models.languages, object)[needs.argmin(1)], "und")
                scores[some] = np.where(letters, sureness(weights, evidence(needs)), 0)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    judged = docs.select(F.struct("*").alias("document"), predict(F.col("text")).alias("found"))
    return judged.select("document", "found.*", (F.col("found.score") > 0.5).alias("accepted"))
