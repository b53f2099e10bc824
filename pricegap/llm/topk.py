"""Exact top-k inner products by a uniform threshold in three phases.

A vector is split into slices of components, and a score is the sum of its
slices' scores.  (1) Each slice of each block of candidates lists its best
partial scores for every query; the full scores of those few candidates give
each query a cutoff that its k-th best result can't fall below.  (2) The cutoff
goes back to all blocks.  A score that reaches it has at least one slice that
reaches an equal share of it, so each slice only passes on entries that do.
(3) The scores of those entries are resolved exactly.

Queries and candidates meet block by block.  A block is one row of packed numbers, and
a pair of blocks returns k entries a query at most, however many candidates tie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegap.llm.tables import stored

SLICES = 4
QUERY_BLOCK = 1 << 21   # components of a block of queries
BLOCK = 1 << 20         # components of a block of candidates
TOGETHER = 1 << 20      # scores held at once
FOLD = 64               # scores that one maximum stands for
LOWEST = -2 ** 63       # below every score
ENTRY = "query_id bigint, vec_id bigint, score bigint"


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block: its ids, cutoffs and vectors, in the fewest bytes that hold every component."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
    kind = next(c for c in ("i2", "i4", "i8") if vectors.min(initial=0) >= np.iinfo(c).min
                and vectors.max(initial=0) <= np.iinfo(c).max)
    first = rows.iloc[0]
    return pd.DataFrame({"dimension": [first["dimension"]], "place": [first["place"]], "others": [first["others"]],
                         "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "cutoffs": [rows["cutoff"].to_numpy(np.int64).tobytes()],
                         "kind": [kind], "vectors": [vectors.astype(kind).tobytes()]})


def _blocks(vectors: DataFrame, own: str, other: str) -> DataFrame:
    """Vectors packed into as many blocks as the column ``own`` says, each once for every block of the ``other`` side."""
    packed = vectors.withColumns({"place": F.pmod(F.xxhash64("vec_id"), own).cast("int"), "others": F.col(other)})
    packed = packed.select("dimension", "place", "others", "vec_id", "vector", "cutoff").groupBy(
        "dimension", "place").applyInPandas(_pack, "dimension int, place int, others int, ids binary, cutoffs binary, "
                                                   "kind string, vectors binary")
    return packed.select("dimension", F.col("place").alias(own), F.explode(F.sequence(F.lit(0), F.col("others") - 1))
                         .alias(other), F.struct("ids", "cutoffs", "kind", "vectors").alias(f"{own}_rows"))


def _met(queries: DataFrame, candidates: DataFrame, pairs: int) -> DataFrame:
    """Every block of queries beside every block of candidates of the same length, one row and about one task a pair."""
    both = ["dimension", "query_blocks", "blocks"]
    return _blocks(queries, "query_blocks", "blocks").repartition(pairs, *both).join(
        _blocks(candidates, "blocks", "query_blocks").repartition(pairs, *both), both).select(
        "dimension", "query_blocks_rows", "blocks_rows")


def _unpack(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, np.frombuffer(block["vectors"], block["kind"]).reshape(len(ids), width)


def _scored(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Some queries beside a block of candidates: ids and cutoffs of the queries, ids of the candidates, each slice's
    scores, and where a query meets itself."""
    for row in (r for batch in batches for r in batch.to_dict("records")):
        width = row["dimension"]
        query_ids, queries = _unpack(row["query_blocks_rows"], width)
        ids, vectors = _unpack(row["blocks_rows"], width)
        cutoffs = np.frombuffer(row["query_blocks_rows"]["cutoffs"], np.int64)
        largest = max(abs(int(end)) for v in (queries, vectors) for end in (v.min(initial=0), v.max(initial=0)))
        # Floating point is exact as long as every sum fits its digits, and fastest.
        bound = largest ** 2 * max(width, 1)
        kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
        cuts = np.array_split(np.arange(width), SLICES)
        sides = [(queries[:, c].astype(kind), np.ascontiguousarray(vectors[:, c].astype(kind).T)) for c in cuts]
        same = pd.DataFrame({"id": query_ids, "row": np.arange(len(query_ids))}).merge(
            pd.DataFrame({"id": ids, "column": np.arange(len(ids))}), on="id")
        step = max(1, TOGETHER // len(ids))
        for at in range(0, len(query_ids), step):
            own = same[(same["row"] >= at) & (same["row"] < at + step)]
            yield (query_ids[at:at + step], cutoffs[at:at + step], ids, [q[at:at + step] @ v for q, v in sides],
                   (own["row"].to_numpy() - at, own["column"].to_numpy()))


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row.

    They lie in the k groups of columns with the highest maxima, so only those are searched."""
    rows, columns = scores.shape
    groups = columns // FOLD
    if groups <= k:
        return np.argpartition(-scores, min(k, columns) - 1, axis=1)[:, :k]
    tops = scores[:, :groups * FOLD].reshape(rows, FOLD, groups).max(axis=1)
    best = np.argpartition(-tops, k - 1, axis=1)[:, :k]
    among = (best[:, :, None] + np.arange(FOLD) * groups).reshape(rows, -1)
    among = np.hstack([among, np.broadcast_to(np.arange(groups * FOLD, columns), (rows, columns - groups * FOLD))])
    found = np.argpartition(-np.take_along_axis(scores, among, axis=1), k - 1, axis=1)[:, :k]
    return np.take_along_axis(among, found, axis=1)


def _entries(query_ids: np.ndarray, ids: np.ndarray, row: np.ndarray, column: np.ndarray, score: np.ndarray,
             k: int) -> pd.DataFrame:
    """The k best of each query's entries; ties go to the smaller id."""
    score = score.astype(np.int64)
    order = np.lexsort((ids[column], ~score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_id": query_ids[row[kept]], "vec_id": ids[column[kept]], "score": score[kept]})


def _best_of_slices(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Phase 1: the k best partial scores of each slice and query, resolved in full."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for query_ids, _, ids, partial, own in _scored(batches):
            for scores in partial:
                scores[own] = -np.inf if scores.dtype.kind == "f" else LOWEST // SLICES
            columns = np.sort(np.hstack([_highest(scores, k) for scores in partial]), axis=1)
            listed = np.diff(columns, axis=1, prepend=-1) > 0
            row, column = np.nonzero(listed)[0], columns[listed]
            score = sum(scores[row, column] for scores in partial)
            other = query_ids[row] != ids[column]
            yield _entries(query_ids, ids, row[other], column[other], score[other], k)
    return run


def _at_least_cutoff(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Phases 2 and 3: entries of which a slice has an equal share of the cutoff
    or more, resolved in full and returned if they reach the cutoff."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for query_ids, cutoffs, ids, partial, own in _scored(batches):
            share = (cutoffs // SLICES).astype(partial[0].dtype)[:, None]
            passed = partial[0] >= share
            for scores in partial[1:]:
                passed |= scores >= share
            passed[own] = False
            row, column = np.divmod(np.flatnonzero(passed), len(ids))
            score = sum(scores[row, column] for scores in partial).astype(np.int64)
            kept = score >= cutoffs[row]
            yield _entries(query_ids, ids, row[kept], column[kept], score[kept], k)
    return run


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products with the other vectors.

    ``vectors`` has vec_id and vector (array of long).  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and a query with
    fewer than k others gets them all.  Rows with a null vec_id or vector, or a
    null component, take no part, a vector meets only vectors of its own
    length, and equal rows count once.
    """
    usable = stored(
        vectors.select("vec_id", "vector")
        .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                & ~F.exists("vector", lambda x: x.isNull()))
        .distinct().withColumn("dimension", F.size("vector")), "top-k-vectors")

    def blocks(rows: Column, components: int) -> Column:
        return F.ceil(rows * F.greatest("dimension", F.lit(1)) / components).cast("int")

    # One row for each length of vectors that has queries.
    sizes = usable.groupBy("dimension").agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).filter(
        "queries > 0").select("dimension", blocks(F.col("rows"), BLOCK).alias("blocks"),
                              blocks(F.col("queries"), QUERY_BLOCK).alias("query_blocks"))
    pairs = sizes.agg(F.sum(F.col("blocks").cast("long") * F.col("query_blocks"))).first()[0] or 1
    candidates = usable.join(F.broadcast(sizes), "dimension").withColumn("cutoff", F.lit(LOWEST))
    queries = candidates.filter(is_query)

    listed = _met(queries, candidates, pairs).mapInPandas(_best_of_slices(k), ENTRY)
    cutoffs = _ranked(listed, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))
    aware = stored(queries.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").withColumn(
        "cutoff", F.coalesce("reached", "cutoff")).drop("query_id", "reached"), "top-k-queries")

    entries = _met(aware, candidates, pairs).mapInPandas(_at_least_cutoff(k), ENTRY)
    return _ranked(entries, k).select("query_id", "rank", "vec_id", "score")
