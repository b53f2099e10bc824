"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target divided by its size.  Those expectations are summed along the
source, one random offset is added, and a document is emitted once for each
whole number its stretch of the sum crosses.  A source therefore comes within
about one document of its target, and no document is emitted more often than
its expectation rounded up.

Along the sum, half of a source's documents run from small to large and the
other half back to small.  Neighbours are then alike in size, and so are both
ends, which keeps the words taken near the target whatever the offset.

The running sum never gathers a source in one task.  Documents are ordered by
size band, then by a hashed block within the band, then by size; each block is
numbered on its own, and only block counts are summed across a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCKS = 64
LAST_BAND = 1000  # above twice the band of any size


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Target of each source, from (source, source_size), one row per source.

    Sources in code-point order (null last) take the weights in turn and share
    the total size by weight.  No target exceeds ``most`` times its source's
    size; what a capped source leaves is shared again by weight.  That ends at
    one common level, size per unit of weight, below which a source is open.
    """
    everything = Window.partitionBy()
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    by_room = everything.orderBy("room", "place")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    return (
        sizes
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", cycle[(F.col("place") - 1) % len(weights)])
        .withColumn("cap", F.lit(most) * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("capped_before", F.coalesce(
            F.sum("cap").over(by_room.rowsBetween(first, -1)), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(0, last)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped_before"))
                    / F.col("weight_left"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level")))
                    .over(everything))
        .select("source", "source_size",
                F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level"))
                .alias("target")))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS,
                most: int = MOST_COPIES, seed: int = 17, blocks: int = BLOCKS) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: ``document`` (the input row), ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).
    Documents of size 0 follow the same rule and add nothing.  A null source
    is a source of its own; repeated rows count as documents of their own.
    The same input and seed give the same copies, however it is partitioned.
    ``blocks`` splits each size band of a source; raise it with the input.
    """
    row = docs.select(F.struct("*").alias("document"), size.cast("long").alias("size"),
                      docs["source"].alias("source"), F.xxhash64(docs["doc_id"], size, F.lit(seed))
                      .alias("draw"))
    band = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    back = F.shiftrightunsigned("draw", 40) % 2 == 1
    row = (row.withColumn("band", F.when(back, LAST_BAND - band).otherwise(band))
              .withColumn("block", F.pmod("draw", F.lit(blocks)).cast("int")))
    # A null source gets a key of its own so that plain equality joins it.
    row = row.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    counts = row.groupBy("source_key", "source", "band", "block").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    along = Window.partitionBy("source_key").orderBy("band", "block")
    starts = counts.select(
        "source_key", "band", "block",
        (F.sum("n").over(along) - F.col("n")).alias("before"))
    targets = targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        "source_size", "target")

    # Every other block runs from large to small, so sizes change smoothly along the sum.
    turn = F.when(F.col("block") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    within = Window.partitionBy("source_key", "band", "block").orderBy(turn, "draw")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Sixteen binary digits keep the sums exact for integral rates.
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(65536)) / 65536
    place = F.col("before") + F.col("nth")
    return (
        row.withColumn("nth", F.row_number().over(within))
        .join(starts, ["source_key", "band", "block"])
        .join(targets, "source_key")
        .withColumn("copies", (F.floor(place * rate + offset)
                               - F.floor((place - 1) * rate + offset)).cast("int"))
        .select("document", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken")))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document's input row, once per copy."""
    return (mixed.filter("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("document.*"))
