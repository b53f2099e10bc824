"""The daily briefing: headline figures, every team's comparison and the feeds' sizes as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegap.functions.labels import format_count, format_percent, format_signed_percent
from pricegap.plans.reports import headline_metrics, latest_day

HEADLINES = {"Latest snapshot": "latest_label", "Teams tracked": "teams_tracked",
             "Largest divergence": "largest_label", "Avg bookmaker margin (vig share)": "mean_vig_label"}


def _percent(value: Column) -> Column:
    return F.when(value.isNull() | F.isnan(value), "nan%").otherwise(format_percent(value))


def _signed(value: Column) -> Column:
    return F.when(value.isNull() | F.isnan(value), "+nan%").when(value == 0, "+0.00%").otherwise(
        format_signed_percent(value))


def daily_briefing(gold: DataFrame, health: DataFrame) -> DataFrame:
    """Labelled lines in three sections, numbered from 1 within each: ``headline``, ``divergence`` and ``feeds``.

    Teams come in the order of the divergence leaderboard, largest difference first."""
    lines = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(name).alias("name"), F.col(c).cast("string").alias("value"))
                      for i, (name, c) in enumerate(HEADLINES.items(), 1)))
    headline = headline_metrics(gold).select(F.lit("headline").alias("section"), F.inline(lines))

    # One day's teams: a small group.
    order = Window.partitionBy("snapshot_date").orderBy(F.desc_nulls_last("abs_divergence"), "team")
    value = F.concat_ws(" / ", _percent(F.col("draftkings_prob")), _percent(F.col("polymarket_prob")),
                        _signed(F.col("divergence")))
    teams = latest_day(gold).select(F.lit("divergence").alias("section"), F.row_number().over(order).alias("position"),
                          F.col("team").alias("name"), value.alias("value"))

    feed = F.when(F.col("source") == "polymarket_markets", 1).otherwise(2)
    feeds = health.select(F.lit("feeds").alias("section"), feed.alias("position"),
                          F.concat(F.lit("bronze."), "source").alias("name"), format_count(F.col("rows")).alias("value"))
    return headline.unionByName(teams).unionByName(feeds)
