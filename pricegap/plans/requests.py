"""The collector's request plan: which sport and market each run asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_requested_markets(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Odds events whose requested (sport, market) pair is in the request plan.

    The semi join keeps each event once however many plan rows match, and NULL
    tags never match.  Adaptive execution broadcasts a plan of a few rows."""
    p = plan.select(F.col("sport_key").alias("sport_key_requested"),
                    F.col("market").alias("market_requested")).distinct()
    kept = events.join(p, ["sport_key_requested", "market_requested"], "left_semi")
    return kept.select(*events.columns)
