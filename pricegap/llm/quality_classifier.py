"""Score document quality with two classifiers that teach each other.

One view sees the text's content (its distinct words and runs of symbols), the
other its metadata (language, source and the text's outward shape).  Both are
logistic models.  In each round, each view labels the unlabelled documents it
is surest about for the other; in the end a third logistic model, fitted on
labelled documents that neither view learned from, weighs and calibrates them.

The models are fitted on a bounded sample (``LABELLED`` labelled and
``UNLABELLED`` other documents, picked by hash) and then score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED, UNLABELLED = 12_000, 4_000
ROUNDS = 3
SURE = 0.98               # how likely a view must find a pseudo-label
TOKENS = 1 << 18          # hashed places of the content view
CLEARLY = 4.5             # standard errors between shares that make a word tell
GROUPS = 64               # hashed places of language and source
LEAST_SCORE = 0.4         # short texts say little, and little evidence shouldn't reject

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Lower-case words without ASCII symbols, and the symbols without the words.
AS_WORDS = bytes.maketrans(UPPER + MARKS, LOWER + b" " * len(MARKS))
AS_MARKS = bytes(c if c in MARKS or c in b" \t\n\v\f\r" else 32 for c in range(256))


def content(data: bytes) -> np.ndarray:
    """Hashed places of the distinct words and symbol runs of a text."""
    found = set(data.translate(AS_WORDS).split())
    found.update(data.translate(AS_MARKS).split())
    places = np.fromiter(map(zlib.crc32, found), np.int64, len(found))
    return np.unique(places % TOKENS).astype(np.int32)


def metadata(lang: str | None, source: str | None, data: bytes) -> np.ndarray:
    """Language and source as hashed flags, and measures of the text's shape."""
    row = np.zeros(GROUPS + 9, np.float32)
    for name, value in (("lang", lang), ("source", source)):
        row[zlib.crc32(f"{name}={value}".encode()) % GROUPS] = 1
    found = data.split()
    size, words = len(data) + 1, len(found) + 1
    row[GROUPS:] = (np.log(size) / 10, 5 * len(data.translate(None, bytes(set(range(256)) - set(UPPER)))) / size,
                    5 * (size - len(data.translate(None, MARKS))) / size,
                    5 * (size - len(data.translate(None, b"0123456789"))) / size,
                    size / words / 10, 10 * data.count(b"\n") / words, 5 * data.count(b"!") / words,
                    3 * (1 - np.log(len(set(found)) + 2) / np.log(words + 1)), 1)
    return row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(forward, backward, size: int, labels: np.ndarray, decay: float, steps: int = 150) -> np.ndarray:
    """Weights of a logistic model by Adam over all rows.

    ``forward`` turns weights into scores, ``backward`` sums rows by weight.
    """
    weight = 1 / len(labels)
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        slope = backward(weight * (_sigmoid(forward(w)) - labels)) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w


class ContentView:
    """Logistic model over hashed words; the last weight is the intercept."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        flat = np.concatenate([*rows, np.empty(0, np.int32)])
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        # Only words whose share differs clearly between good and bad documents count;
        # the many rare words would otherwise fit the sample by heart.
        good = labels.sum()
        in_good = np.bincount(flat, labels[owner], TOKENS)
        in_all = np.bincount(flat, minlength=TOKENS)
        share = in_all / len(labels)
        spread = np.sqrt(share * (1 - share) * (1 / good + 1 / (len(labels) - good)))
        gap = np.abs(in_good / good - (in_all - in_good) / (len(labels) - good))
        told = np.flatnonzero((in_all > 2) & (gap > CLEARLY * spread))
        column = np.full(TOKENS, -1)
        column[told] = np.arange(len(told))
        owner, flat = owner[column[flat] >= 0], column[flat][column[flat] >= 0]

        def forward(w):
            return np.bincount(owner, w[flat], len(rows)) + w[-1]

        def backward(g):
            return np.append(np.bincount(flat, g[owner], len(told)), g.sum())

        fitted = fit_logistic(forward, backward, len(told) + 1, labels, 1e-4)
        self.weights = np.zeros(TOKENS + 1, np.float32)
        self.weights[told], self.weights[TOKENS] = fitted[:-1], fitted[-1]

    def score(self, rows) -> np.ndarray:
        return np.array([self.weights[r].sum() + self.weights[TOKENS] for r in rows], float)


class MetadataView:
    """Logistic model over metadata."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        table = np.stack(rows).astype(float)
        self.weights = fit_logistic(lambda w: table @ w, lambda g: table.T @ g, table.shape[1], labels, 1e-4, 600)

    def score(self, rows) -> np.ndarray:
        return np.stack([*rows]) @ self.weights if len(rows) else np.empty(0)


@dataclass
class Model:
    """The fitted views and the weights that combine them (content, metadata, intercept)."""
    content: ContentView
    metadata: MetadataView
    weights: np.ndarray

    def score(self, content_rows, metadata_rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one, two = self.content.score(content_rows), self.metadata.score(metadata_rows)
        return _sigmoid(one), _sigmoid(two), _sigmoid(
            self.weights[0] * one + self.weights[1] * two + self.weights[2])


def co_train(sample: pd.DataFrame) -> Model | None:
    """Fit both views and their combination; None unless both labels occur.

    ``sample`` has content, metadata and label (1 good, 0 bad, NaN unlabelled).
    """
    known = sample[sample["label"].notna()].reset_index(drop=True)
    if known["label"].nunique() < 2:
        return None
    held_out = np.arange(len(known)) % 4 == 3
    if known["label"][held_out].nunique() < 2 or known["label"][~held_out].nunique() < 2:
        held_out = np.zeros(len(known), bool)
    learned = known[~held_out]
    pool = sample[sample["label"].isna()].reset_index(drop=True)
    views, columns = (ContentView, MetadataView), ("content", "metadata")
    taught = [learned, learned]
    for turn in range(ROUNDS):
        fitted = [view(list(rows[column]), rows["label"].to_numpy(float))
                  for view, column, rows in zip(views, columns, taught)]
        if turn == ROUNDS - 1 or pool.empty:
            break
        for own, other in ((0, 1), (1, 0)):
            chance = _sigmoid(fitted[own].score(list(pool[columns[own]])))
            sure = (chance >= SURE) | (chance <= 1 - SURE)
            taught[other] = pd.concat([learned, pool[sure].assign(label=(chance[sure] > 0.5).astype(float))])
    checked = known[held_out] if held_out.any() else known
    both = np.stack([fitted[0].score(list(checked["content"])), fitted[1].score(list(checked["metadata"])),
                     np.ones(len(checked))], axis=1)
    weights = fit_logistic(lambda w: both @ w, lambda g: both.T @ g, 3, checked["label"].to_numpy(float), 1e-3, 300)
    return Model(*fitted, weights)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        data = [(t or "").encode() for t in batch["text"]]
        yield pd.DataFrame({
            "label": batch["label"],
            "content": [content(d).tobytes() for d in data],
            "metadata": [metadata(*x).tobytes() for x in zip(batch["lang"], batch["source"], data)]})


def training_sample(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Features of the bounded sample.  Good means quality 1 and not toxic;
    rows that leave that open count as unlabelled."""
    label = (F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0.0)
             .when(F.col("quality") == 1, 1.0))
    marked = labels.select("doc_id", label.alias("label")).filter("label is not null").groupBy("doc_id").agg(
        F.min("label").alias("label"))
    order = F.xxhash64("doc_id")
    some = marked.orderBy(order, "doc_id").limit(LABELLED)
    rest = (docs.select("doc_id").join(marked, "doc_id", "left_anti").distinct()
            .orderBy(order, "doc_id").limit(UNLABELLED).withColumn("label", F.lit(None).cast("double")))
    chosen = docs.select("doc_id", "text", "lang", "source").join(
        F.broadcast(some.unionByName(rest)), "doc_id")  # LABELLED + UNLABELLED rows at most
    sample = chosen.select("label", "text", "lang", "source").mapInPandas(
        _features, "label double, content binary, metadata binary").toPandas()
    for column, kind in (("content", np.int32), ("metadata", np.float32)):
        sample[column] = [np.frombuffer(b, kind) for b in sample[column]]
    return sample


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each input row as ``document``, with content_score, metadata_score, score and kept.

    Scores are chances of being good, from 0 to 1; ``kept`` means a score of
    ``LEAST_SCORE`` or more.  A null text counts as empty.  Without labelled
    examples of both kinds nothing is rejected, and all scores are 1.
    """
    model = co_train(training_sample(docs, labels))
    score = _scorer(docs.sparkSession.sparkContext.broadcast(model))
    rows = docs.select(F.struct("*").alias("document"), score("text", "lang", "source").alias("found"))
    return rows.select("document", "found.*", (F.col("found.score") >= LEAST_SCORE).alias("kept"))


def _scorer(model):
    """A vectorized function from text, lang and source to the three scores."""
    @F.pandas_udf("content_score double, metadata_score double, score double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        if model.value is None:
            found = (np.ones(len(text)),) * 3
        else:
            data = [(t or "").encode() for t in text]
            found = model.value.score([content(d) for d in data],
                                      [metadata(*x) for x in zip(lang, source, data)])
        return pd.DataFrame(dict(zip(("content_score", "metadata_score", "score"), found)))
    return score
