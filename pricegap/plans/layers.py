"""Ad hoc SQL over the warehouse's layers.

Bronze tables, both silver models and the gold table are registered as
temporary views under their names, so an analyst can join across layers
with ``spark.sql``.  Nothing is stored: each view is the plan that builds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricegap.plans import gold as gold_plan
from pricegap.plans import quality, silver
from pricegap.sources import Bronze, publish_view
from pricegap.sources.bronze import MARKETS, ODDS

# UTC calendar day of an instant, whatever the session time zone.
_UTC_DAY = "date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000) AS INT))"

# Rows per UTC day in each layer of the prediction-market side: how much of
# the raw history survives cleaning, and how many gold rows it feeds.
ROWS_PER_LAYER_SQL = f"""
WITH bronze AS (
    SELECT {_UTC_DAY.format(ts="snapshot_ts")} AS snapshot_date, count(*) AS bronze_market_rows
    FROM market_snapshots GROUP BY 1
), odds AS (
    SELECT {_UTC_DAY.format(ts="snapshot_ts")} AS snapshot_date, count(*) AS bronze_odds_events
    FROM odds_events GROUP BY 1
), cleaned AS (
    SELECT {_UTC_DAY.format(ts="snapshot_ts")} AS snapshot_date, count(*) AS silver_market_rows,
           count(world_cup_team) AS team_market_rows
    FROM silver_markets GROUP BY 1
), gold AS (
    SELECT snapshot_date, count(*) AS gold_rows FROM gold_divergence GROUP BY 1
)
SELECT snapshot_date, coalesce(bronze_market_rows, 0) AS bronze_market_rows, coalesce(bronze_odds_events, 0) AS bronze_odds_events,
       coalesce(silver_market_rows, 0) AS silver_market_rows,
       coalesce(team_market_rows, 0) AS team_market_rows, coalesce(gold_rows, 0) AS gold_rows
FROM bronze
FULL JOIN odds USING (snapshot_date)
FULL JOIN cleaned USING (snapshot_date)
FULL JOIN gold USING (snapshot_date)
"""


def register_layers(bronze: Bronze) -> list[str]:
    """Register bronze, silver and gold views; returns their names."""
    markets, odds = bronze.markets, bronze.odds
    publish_view(markets, MARKETS)
    publish_view(odds, ODDS)
    quotes = publish_view(silver.silver_odds_all_history(odds, *bronze.split()),
                          silver.ALL_ODDS_VIEW)
    parsed = publish_view(silver.silver_markets(markets), quality.SILVER_MARKETS)
    publish_view(gold_plan.daily_divergence(quotes, parsed), quality.GOLD)
    return [MARKETS, ODDS, silver.ALL_ODDS_VIEW, quality.SILVER_MARKETS, quality.GOLD]


def query_layers(spark: SparkSession, bronze: Bronze, sql: str = ROWS_PER_LAYER_SQL) -> DataFrame:
    """Run ``sql`` over the registered layers."""
    register_layers(bronze)
    return spark.sql(sql)
