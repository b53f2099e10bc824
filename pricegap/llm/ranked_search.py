"""Rank documents for text queries, without scoring every document for every query.

Each query term has an impact list: the documents that hold it, strongest first.
The lists of a query are read in parallel.  A document met in one list is looked up
directly in the others, which gives its full score and its positions there.  A
list's best position is the last one before which everything was seen, in whatever
way.  No unseen document can score more than the sum of the impacts at the best
positions, so reading ends when that sum falls below the k-th best score.  (An
equal sum could still hide a document that wins a tie.)

The documents are divided into blocks, each with impact lists of its own, so no list
grows with the corpus.  A task keeps its best documents from block to block, and the
best of all tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegap.llm.tables import stored

QUERIES = 1_000     # queries answered in one pass over the documents
CELLS = 1 << 24     # terms times documents of one block
DEPTH = 64          # positions of each list read in the first step
NO_ID = 2 ** 63 - 1  # stands for a null doc_id, which loses every tie

# Bytes of terms: digits, letters and all of non-ASCII text, with A-Z lower-cased; others separate terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Block:
    """Impact lists of some documents, one after another in one array."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        term, self.ids, self.docs = term[order], ids, owner[order]
        self.impact = np.append(impact[order], 0)  # the last stands for documents that lack a term
        self.first = np.searchsorted(term, np.arange(n_terms + 1))
        self.place = np.full((n_terms, len(ids)), len(order), np.int32)
        self.place[term, self.docs] = np.arange(len(order))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]):
        """The k best (scores, ids) of this block's documents and of ``best``, found earlier."""
        first, last = self.first[terms], self.first[terms + 1]
        place, position = self.place[terms], first.copy()
        seen, met = np.zeros(len(self.impact), bool), np.zeros(len(self.ids), bool)
        depth = DEPTH
        while (position < last).any():
            parts = [self.docs[a:b] for a, b in zip(position, np.minimum(first + depth, last)) if a < b]
            depth *= 4
            new = np.concatenate(parts) if parts else np.empty(0, int)
            new = np.unique(new[~met[new]])
            met[new] = True
            there = place[:, new]
            seen[there] = True
            best = best_of(np.append(best[0], weights @ self.impact[there]), np.append(best[1], self.ids[new]), k)
            for i, (a, b) in enumerate(zip(position, last)):
                gap = int(seen[a:b].argmin()) if a < b else 0
                position[i] = b if a < b and seen[a + gap] else a + gap
            reached = np.where(position < last, self.impact[np.maximum(position - 1, first)], 0)
            if len(best[0]) == k and weights @ reached < best[0][-1]:
                break
        return best


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * k:
        likely = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[likely], ids[likely]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _answer(docs: DataFrame, items: list, k: int, result: T.StructType) -> DataFrame:
    """The k best documents of each of a bounded number of queries."""
    spark = docs.sparkSession
    asked = [Counter(terms_of(item["text"])) for item in items]
    words = sorted(set().union(*asked))
    number = spark.sparkContext.broadcast({word: i for i, word in enumerate(words)})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = number.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                terms = terms_of(text)
                found = Counter(map(known.get, terms))
                found.pop(None, None)
                rows.append((doc_id, len(terms), np.fromiter(found, np.int32, len(found)),
                             np.fromiter(found.values(), np.int32, len(found))))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    indexed = stored(rows.mapInPandas(index, "doc_id bigint, n bigint, terms array<int>, times array<int>"),
                     "search-terms")
    sizes = indexed.filter("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    held = np.zeros(len(words), np.int64)
    for row in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([int(1000 * math.log((2 * sizes.docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    place = {word: i for i, word in enumerate(words)}
    queries = spark.sparkContext.broadcast([
        (np.array([place[t] for t in terms], np.int64),
         np.array([weight[place[t]] * n for t, n in terms.items()], np.int64)) for terms in asked])

    each = max(1, CELLS // max(1, len(words)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64),) * 2 for _ in items]
        for batch in batches:
            for at in range(0, len(batch), each):
                part = batch.iloc[at:at + each]
                owner = np.repeat(np.arange(len(part)), part["terms"].map(len))
                times = np.concatenate(part["times"].to_numpy()).astype(np.int64)
                length = 100 - 75 + 75 * part["n"].to_numpy() * sizes.docs // sizes.terms
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[owner])
                block = Block(part["doc_id"].to_numpy(), owner, np.concatenate(part["terms"].to_numpy()), impact,
                              len(words))
                best = [block.search(*query, k, b) for query, b in zip(queries.value, best)]
        for i, (item, (scores, ids)) in enumerate(zip(items, best)):
            yield pd.DataFrame({"query": i, "item_id": item["item_id"], "doc_id": ids, "score": scores})

    found = indexed.filter(F.size("terms") > 0).mapInPandas(search, T.StructType([
        T.StructField("query", T.IntegerType()), result["item_id"], *result.fields[2:]]))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of each query: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term counts for more the fewer documents
    hold it, and the more often it occurs in a document for its length.  Equal scores rank by doc_id, null
    last; documents that share a doc_id rank one by one.  Null and empty texts hold no terms, and a query
    without a match has no rows.  Equal rows of ``items`` are one query.  The documents are read once for
    every QUERIES queries.
    """
    asked = items.select("item_id", "text").distinct()
    result = T.StructType([asked.schema["item_id"], T.StructField("rank", T.IntegerType()),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    parts = max(1, math.ceil(asked.count() / QUERIES))
    answers = docs.sparkSession.createDataFrame([], result)
    for part in range(parts):
        some = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if any(terms_of(item["text"]) for item in some):
            answers = answers.unionByName(_answer(docs, some, k, result))
    return answers
