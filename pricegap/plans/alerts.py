"""Alerts when a bookmaker and the prediction market drift apart, and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegap.sources.versioned import VersionedTable

ALERT_COLUMNS = ["snapshot_date", "team", "draftkings_prob", "polymarket_prob", "divergence"]
# A divergence is high from this share of the market's price on.
HIGH_SHARE = 0.125
COOLDOWN_DAYS = 3


def daily_rows(gold: DataFrame) -> DataFrame:
    """One gold row per team and day with all values present: the one that diverges most."""
    prob, size = F.col("polymarket_prob"), F.col("abs_divergence")
    rows = gold.where(F.col("team").isNotNull() & prob.isNotNull() & size.isNotNull() & ~F.isnan(prob) & ~F.isnan(size))
    return rows.groupBy("team", "snapshot_date").agg(
        F.min_by(F.struct(*gold.columns), F.struct(-size, prob, F.struct(*ALERT_COLUMNS))).alias("row")).select("row.*")


def divergence_alerts(gold: DataFrame, high_share: float = HIGH_SHARE, cooldown: int = COOLDOWN_DAYS) -> DataFrame:
    """Days on which a team's divergence rises above a share of its price.

    A team's next alert comes ``cooldown`` days after its last one at the earliest; a
    crossing in between is dropped and doesn't prolong the wait.  That depends on the
    order of the crossings, so each team's crossings, one a day at most, are walked in
    order within one row."""
    high = F.col("abs_divergence") > F.lit(high_share) * F.col("polymarket_prob")
    before = F.lag("high", 1, False).over(Window.partitionBy("team").orderBy("snapshot_date"))
    crossings = daily_rows(gold).withColumn("high", high).withColumn("crosses", F.col("high") & ~before).where("crosses")
    row = F.struct(*ALERT_COLUMNS)
    walked = crossings.groupBy("team").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(F.aggregate(
        "rows", F.slice("rows", 1, 0), lambda raised, r: F.when(
            (F.size(raised) == 0) | (F.datediff(r["snapshot_date"], F.get(raised, F.size(raised) - 1)["snapshot_date"])
                                     >= cooldown), F.array_append(raised, r)).otherwise(raised)).alias("raised"))
    return walked.select(F.inline("raised")).select(*ALERT_COLUMNS)


def record_alerts(alerts: DataFrame, path: str, cooldown: int = COOLDOWN_DAYS) -> DataFrame:
    """Add new alerts to the history table at ``path`` and return the whole history.

    An alert that the history has, or that falls into the wait around one it has, isn't
    added.  So a rerun changes nothing, and revised gold can't raise a team's alert twice."""
    table = VersionedTable(alerts.sparkSession, path)
    known = table.read()
    if known is not None:
        old = known.select(F.col("team").alias("_team"), F.col("snapshot_date").alias("_date"))
        near = (F.col("team") == F.col("_team")) & (F.abs(F.datediff("snapshot_date", "_date")) < cooldown)
        alerts = alerts.join(old, near, "left_anti")
    table.append(alerts.select(*ALERT_COLUMNS).repartition(1))
    return table.read().select(*ALERT_COLUMNS)
