"""Which source moves first: correlations of daily changes at an offset of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegap.functions import team_key

MAX_LAG = 3
MIN_PAIRS = 10
# A change this small is rounding noise of the daily means.
NO_CHANGE = 1e-9


def daily_changes(daily: DataFrame, value: str) -> DataFrame:
    """Change of a team's daily value since the day before, where both days have one.

    Spellings of one team on one day are averaged."""
    rows = daily.where(F.col("team").isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    by_team = rows.groupBy(team_key(F.col("team")).alias("team"), "snapshot_date").agg(F.avg(value).alias("value"))
    in_order = Window.partitionBy("team").orderBy("snapshot_date")
    change = F.col("value") - F.lag("value").over(in_order)
    next_day = F.datediff("snapshot_date", F.lag("snapshot_date").over(in_order)) == 1
    return by_team.select("team", "snapshot_date", F.when(next_day, F.when(
        F.abs(change) < NO_CHANGE, 0.0).otherwise(change)).alias("change")).where(F.col("change").isNotNull())


def lead_lag(book_daily: DataFrame, market_daily: DataFrame, max_lag: int = MAX_LAG,
             min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Per team and lag, the correlation of the bookmaker's changes with the market's ``lag_days`` later.

    A high correlation at a positive lag means that the bookmaker moved first.  It is NULL
    if either side never varies.  Each change is copied once per lag, so all lags take one
    equality join."""
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    book = daily_changes(book_daily, "book_prob").select("team", "snapshot_date", F.col("change").alias("book"),
                                                         lags.alias("lag_days"))
    book = book.withColumn("snapshot_date", F.date_add("snapshot_date", F.col("lag_days")))
    market = daily_changes(market_daily, "market_prob").withColumnRenamed("change", "market")
    varies = (F.min("book") < F.max("book")) & (F.min("market") < F.max("market"))
    spread = F.stddev_pop("book") * F.stddev_pop("market")
    return book.join(market, ["team", "snapshot_date"]).groupBy("team", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varies, F.try_divide(F.covar_pop("book", "market"), spread)).alias("correlation")).where(
            F.col("pairs") >= min_pairs)
