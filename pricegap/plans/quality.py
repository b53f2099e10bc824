"""The warehouse's thirteen data checks.

Eleven not-null checks over silver odds, silver markets and gold, plus two
range checks.  Each model is checked with a single conditional aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.operators import (check_counts, market_prices_out_of_range,
                                probability_out_of_range)

SILVER_ODDS = "silver_odds"
SILVER_MARKETS = "silver_markets"
GOLD = "gold_divergence"

# Columns each model requires to be filled.
REQUIRED = {
    SILVER_ODDS: ["snapshot_ts", "bookmaker", "decimal_odds", "implied_probability"],
    SILVER_MARKETS: ["snapshot_ts", "question", "yes_price"],
    GOLD: ["team", "draftkings_prob", "polymarket_prob", "divergence"],
}
PROBABILITIES_VALID = "probabilities_valid"
PRICES_VALID = "polymarket_prices_valid"


def probability_violations(quotes: DataFrame) -> DataFrame:
    """Silver quotes whose implied probability is not strictly in (0, 1)."""
    return quotes.where(probability_out_of_range(F.col("implied_probability")))


def market_price_violations(markets: DataFrame, low: float = 0.95,
                            high: float = 1.05) -> DataFrame:
    """Silver markets with Yes outside [0, 1] or Yes + No outside [low, high]."""
    return markets.where(market_prices_out_of_range(F.col("yes_price"), F.col("no_price"),
                                                    low, high))


def _model_checks(model: str, df: DataFrame, conditions=None) -> DataFrame:
    return check_counts(df, REQUIRED[model], conditions).select(
        F.lit(model).alias("model"), "check", "failures")


def silver_checks(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """The nine silver checks: ``model, check, failures``."""
    odds = _model_checks(SILVER_ODDS, quotes, {
        PROBABILITIES_VALID: probability_out_of_range(F.col("implied_probability"))})
    mkts = _model_checks(SILVER_MARKETS, markets, {
        PRICES_VALID: market_prices_out_of_range(F.col("yes_price"), F.col("no_price"))})
    return odds.unionByName(mkts)


def gold_checks(gold: DataFrame) -> DataFrame:
    """The four gold not-null checks: ``model, check, failures``."""
    return _model_checks(GOLD, gold)


def with_passed(checks: DataFrame) -> DataFrame:
    return checks.select("model", "check", F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == F.lit(0)).alias("passed"))


def quality_report(quotes: DataFrame, markets: DataFrame, gold: DataFrame) -> DataFrame:
    """All thirteen checks with ``model, check, failures, passed``."""
    return with_passed(silver_checks(quotes, markets).unionByName(gold_checks(gold)))


def null_counts(quotes: DataFrame, markets: DataFrame, gold: DataFrame) -> DataFrame:
    """NULL counts of the eleven required columns: ``model, column_name, nulls``."""
    checks = (_model_checks(SILVER_ODDS, quotes).unionByName(_model_checks(SILVER_MARKETS, markets))
              .unionByName(gold_checks(gold)))
    return checks.select("model",
                         F.regexp_replace("check", "^not_null_", "").alias("column_name"),
                         F.col("failures").cast("bigint").alias("nulls"))
