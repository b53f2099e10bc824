"""The history of each prediction market's details, without repeating them in every snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegap.functions import snapshot_date
from pricegap.sources.versioned import VersionedTable

DETAILS = ["question", "slug", "event_slug", "description", "end_date", "outcomes", "active", "closed"]
VERSION_COLUMNS = ["id", "valid_from", "valid_to", "snapshots", *DETAILS]


def market_versions(markets: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """One row per unchanged stretch of a market's details: ``valid_from``, ``valid_to`` and ``snapshots``.

    A market's rows of one snapshot count once, with the smallest details.  ``open_versions`` are the stretches
    that earlier snapshots left without an end; ``markets`` then holds later snapshots, which extend or end
    them.  Details are long and rarely change, so only the distinct ones of each market are kept and put in
    order; its snapshots carry their place in that order."""
    rows = markets.select("id", "snapshot_ts", F.lit(1).cast("bigint").alias("snapshots"), *DETAILS)
    if open_versions is not None:
        rows = rows.unionByName(open_versions.select("id", F.col("valid_from").alias("snapshot_ts"), "snapshots", *DETAILS))
    # JSON text would cut the end date to milliseconds.
    text = F.to_json(F.struct(F.struct(*DETAILS), F.unix_micros("end_date")), {"ignoreNullFields": "false"})
    rows = rows.where(F.col("id").isNotNull()).withColumn("digest", F.unhex(F.sha2(text, 256)))
    details = rows.select("id", "digest", *DETAILS).distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("id").orderBy(*DETAILS)))
    placed = rows.select("id", "snapshot_ts", "snapshots", "digest").join(details.select("id", "digest", "place"), ["id", "digest"])
    placed = placed.groupBy("id", "snapshot_ts").agg(F.min("place").alias("place"), F.max("snapshots").alias("snapshots"))
    in_order = Window.partitionBy("id").orderBy("snapshot_ts")
    starts = F.coalesce(F.col("place") != F.lag("place").over(in_order), F.lit(True))
    numbered = placed.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(in_order))
    spans = numbered.groupBy("id", "version").agg(F.min("snapshot_ts").alias("valid_from"), F.sum("snapshots").alias("snapshots"),
                                                  F.first("place").alias("place"))
    spans = spans.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")))
    return spans.where(F.col("valid_from").isNotNull()).join(details, ["id", "place"]).select(*VERSION_COLUMNS)


def extend_versions(spark: SparkSession, markets: DataFrame, path: str) -> DataFrame:
    """Bring the version table at ``path`` up to date with ``markets`` and return it.

    Only snapshots newer than those the table has seen take part, and only the days on which open versions
    began are rewritten, in one step.  Versions that have an end never change."""
    table = VersionedTable(spark, path)
    known = table.read()
    if known is None:
        fresh = market_versions(markets).withColumn("seen", F.lit(None).cast("timestamp"))
        kept, days = None, None
    else:
        seen = known.agg(F.max(F.unix_micros("seen"))).first()[0]
        markets = markets.where(F.unix_micros("snapshot_ts") > seen)
        still_open = known.where(F.col("valid_to").isNull())
        days = [r[0] for r in still_open.select("snapshot_date").distinct().collect()]
        fresh = market_versions(markets, still_open).withColumn("seen", F.lit(None).cast("timestamp"))
        kept = known.where(F.col("valid_to").isNotNull() & F.col("snapshot_date").isin(days))
    newest = markets.agg(F.max(F.unix_micros("snapshot_ts"))).first()[0]
    if newest is not None:
        fresh = fresh.withColumn("seen", F.timestamp_micros(F.lit(newest)))
        fresh = fresh.withColumn("snapshot_date", snapshot_date(F.col("valid_from")))
        table.replace(fresh if kept is None else fresh.unionByName(kept), days)
    done = table.read()
    return done.select(*VERSION_COLUMNS) if done is not None else market_versions(markets)
