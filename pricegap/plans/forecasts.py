"""How prices move and how good they were: exchange spreads, price changes, calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegap.operators import latest_value
from pricegap.plans.silver import parsed_markets

BACK_MARKETS = ("h2h", "outrights")
LAY_SUFFIX = "_lay"
HOUR = 3_600_000_000  # microseconds
# How far a snapshot may be from the moment a price is compared with.
TOLERANCE = 6 * HOUR


def exchange_spread(quotes: DataFrame) -> DataFrame:
    """Gap between the best back and lay odds of each outcome on an exchange.

    An outcome needs a finite quote of each kind.  The spread is a difference of
    probabilities, positive when the lay odds are above the back odds."""
    kind, odds = F.col("market_type"), F.col("decimal_odds")
    lay = kind.isin(*(m + LAY_SUFFIX for m in BACK_MARKETS))
    finite = quotes.where((kind.isin(*BACK_MARKETS) | lay) & ~F.isnan(odds) & (odds < float("inf")))
    sides = finite.select(
        "snapshot_ts", "sport_key", "home_team", "away_team", "bookmaker",
        F.when(lay, F.substring_index(kind, LAY_SUFFIX, 1)).otherwise(kind).alias("market_type"),
        "outcome_name", F.when(~lay, odds).alias("back"), F.when(lay, odds).alias("lay"))
    best = sides.groupBy(*sides.columns[:7]).agg(F.max("back").alias("back_odds"),
                                                 F.min("lay").alias("lay_odds"))
    return best.where("back_odds IS NOT NULL AND lay_odds IS NOT NULL").withColumn(
        "spread", 1 / F.col("back_odds") - 1 / F.col("lay_odds"))


def _snapshots(markets: DataFrame) -> DataFrame:
    """One row per market and snapshot: repeated rows count once, with their greatest values."""
    return parsed_markets(markets).groupBy("id", "snapshot_ts").agg(
        F.max("yes_price").alias("yes_price"), F.max("end_date").alias("end_date"))


def _price_before(hours: int) -> Column:
    """Yes price of the same market at the snapshot closest to ``hours`` earlier.

    Both frames span a few hours, so a market's long history is never gathered."""
    back = hours * HOUR
    in_time = Window.partitionBy("id").orderBy("at")
    seen = F.struct("at", "yes_price")
    before = F.last(seen).over(in_time.rangeBetween(-back - TOLERANCE, -back))
    after = F.first(seen).over(in_time.rangeBetween(-back + 1, -back + TOLERANCE))
    moment = F.col("at") - back
    return F.when(after.isNull() | (moment - before["at"] <= after["at"] - moment),
                  before["yes_price"]).otherwise(after["yes_price"])


def price_changes(markets: DataFrame) -> DataFrame:
    """One-day and one-week change of every market's Yes price at every snapshot.

    NULL where no snapshot lies within six hours of the earlier moment."""
    rows = _snapshots(markets).withColumn("at", F.unix_micros("snapshot_ts"))
    return rows.select("id", "snapshot_ts", "yes_price",
                       (F.col("yes_price") - _price_before(24)).alias("day_change"),
                       (F.col("yes_price") - _price_before(168)).alias("week_change"))


def market_calibration(markets: DataFrame) -> DataFrame:
    """Brier score of each ended market's Yes prices against its final price.

    A market has ended when the end date of its last row is not after the newest
    snapshot of all.  Only prices from before the end count, the last row excluded."""
    rows = _snapshots(markets)
    newest = latest_value(parsed_markets(markets), "snapshot_ts")
    if newest is None:
        newest = F.lit(None)
    last = F.max(F.struct("snapshot_ts", "yes_price", "end_date")).over(Window.partitionBy("id"))
    ended = rows.select("id", "snapshot_ts", "yes_price", last.alias("last")).where(
        F.col("last.end_date") <= newest)
    outcome = (F.col("last.yes_price") > 0.5).cast("int")
    counts = (F.col("snapshot_ts") < F.col("last.end_date")) & (
        F.col("snapshot_ts") < F.col("last.snapshot_ts"))
    error = F.when(counts, F.pow(F.col("yes_price") - outcome, F.lit(2)))
    return ended.groupBy("id").agg(F.max(outcome).alias("outcome"), F.count(error).alias("forecasts"),
                                   F.avg(error).alias("brier"))
