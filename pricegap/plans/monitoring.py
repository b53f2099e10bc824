"""Feed monitoring: volumes per snapshot and freshness of each bronze feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.functions import (BINARY_OUTCOMES, extract_team, json_array_item, parse_price,
                                snapshot_date)
from pricegap.operators import nested_sizes, split_sizes
from pricegap.plans.silver import parsed_markets

# Markets the feed is asked for per snapshot.
MARKET_CAP = 300


def table_freshness(df: DataFrame, source: str) -> DataFrame:
    """Row count and newest snapshot of one feed; empty gives ``0, NULL``."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.max("snapshot_ts").alias("latest_snapshot")).select(
        F.lit(source).alias("source"), "rows", "latest_snapshot")


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack per-source results by column name, keeping duplicates."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def feed_health(markets: DataFrame, events: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows and newest snapshot of both bronze feeds, before any cleaning.

    The odds feed counts root event rows of both layouts, not quotes."""
    odds_roots = events.select("snapshot_ts").unionByName(roots.select("snapshot_ts"))
    return union_sources(table_freshness(markets.select("snapshot_ts"), "polymarket_markets"),
                         table_freshness(odds_roots, "bookmaker_odds"))


def snapshot_sizes(markets: DataFrame, cap: int = MARKET_CAP) -> DataFrame:
    """Rows per market snapshot and how many survive each cleaning stage.

    One aggregate with conditional counts; the price JSON is parsed only for
    rows that are already open and binary."""
    is_open = F.coalesce(F.col("active") & ~F.col("closed"), F.lit(False))
    binary = is_open & F.coalesce(F.col("outcomes") == F.lit(BINARY_OUTCOMES), F.lit(False))
    yes = F.when(binary, parse_price(json_array_item(F.col("outcome_prices"), 0)))
    priced = markets.withColumn("_silver", binary & yes.isNotNull())
    team = F.col("_silver") & extract_team(F.col("question")).isNotNull()
    return (priced.groupBy("snapshot_ts")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(is_open).alias("open_rows"),
                 F.count_if(F.col("_silver")).alias("silver_rows"),
                 F.count_if(team).alias("team_rows"))
            .withColumn("over_cap", F.col("open_rows") > F.lit(cap)))


def odds_snapshot_sizes(events: DataFrame, roots: DataFrame, bookmakers: DataFrame,
                        book_markets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events, bookmaker entries, quotes and valid quotes per odds snapshot and sport.

    Nested events are counted in place; the split layout is pre-aggregated
    per market and bookmaker before its joins."""
    per_event = nested_sizes(events).unionByName(
        split_sizes(roots, bookmakers, book_markets, outcomes))
    return (per_event.groupBy("snapshot_ts", "sport_key_requested")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("books").alias("books"),
                 F.sum("quotes").alias("quotes"), F.sum("valid_quotes").alias("valid_quotes")))


def daily_market_prices(markets: DataFrame) -> DataFrame:
    """Daily Yes-price summary of every open binary market, per market id."""
    return (parsed_markets(markets)
            .groupBy(snapshot_date(F.col("snapshot_ts")).alias("snapshot_date"), "id")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.avg("yes_price").alias("mean_yes"),
                 F.min("yes_price").alias("min_yes"), F.max("yes_price").alias("max_yes")))
