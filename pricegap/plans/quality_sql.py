"""DuckDB statements of the data checks.

Each statement runs over the bronze tables registered as views under their own
names and states what the Spark dataset of the same name returns; the tests
compare the two.  Spark code never uses them.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import GOLD_CTE, MARKETS_CTE, MARKET_COLS, QUOTES_CTE, QUOTE_COLS

PROBABILITY_VIOLATIONS_SQL = (f"WITH {QUOTES_CTE} SELECT {QUOTE_COLS} FROM quotes "
                              "WHERE implied_probability <= 0 OR implied_probability >= 1")

MARKET_PRICE_VIOLATIONS_SQL = (f"WITH {MARKETS_CTE} SELECT {MARKET_COLS} FROM markets "
                               "WHERE yes_price < 0 OR yes_price > 1 "
                               "OR yes_price + no_price < 0.95 OR yes_price + no_price > 1.05")

_NULLS_CTE = f"""{GOLD_CTE},
nulls AS (
    SELECT 'silver_odds' AS model, 'snapshot_ts' AS column_name,
           count(*) FILTER (WHERE snapshot_ts IS NULL) AS nulls FROM quotes
    UNION ALL SELECT 'silver_odds', 'bookmaker', count(*) FILTER (WHERE bookmaker IS NULL) FROM quotes
    UNION ALL SELECT 'silver_odds', 'decimal_odds',
                     count(*) FILTER (WHERE decimal_odds IS NULL) FROM quotes
    UNION ALL SELECT 'silver_odds', 'implied_probability',
                     count(*) FILTER (WHERE implied_probability IS NULL) FROM quotes
    UNION ALL SELECT 'silver_markets', 'snapshot_ts',
                     count(*) FILTER (WHERE snapshot_ts IS NULL) FROM markets
    UNION ALL SELECT 'silver_markets', 'question', count(*) FILTER (WHERE question IS NULL) FROM markets
    UNION ALL SELECT 'silver_markets', 'yes_price', count(*) FILTER (WHERE yes_price IS NULL) FROM markets
    UNION ALL SELECT 'gold_divergence', 'team', count(*) FILTER (WHERE team IS NULL) FROM gold
    UNION ALL SELECT 'gold_divergence', 'draftkings_prob',
                     count(*) FILTER (WHERE draftkings_prob IS NULL) FROM gold
    UNION ALL SELECT 'gold_divergence', 'polymarket_prob',
                     count(*) FILTER (WHERE polymarket_prob IS NULL) FROM gold
    UNION ALL SELECT 'gold_divergence', 'divergence',
                     count(*) FILTER (WHERE divergence IS NULL) FROM gold
)"""

NULL_COUNTS_SQL = f"WITH {_NULLS_CTE} SELECT model, column_name, nulls FROM nulls"

QUALITY_REPORT_SQL = f"""WITH {_NULLS_CTE},
checks AS (
    SELECT model, 'not_null_' || column_name AS "check", nulls AS failures FROM nulls
    UNION ALL
    SELECT 'silver_odds', 'probabilities_valid', count(*) FROM quotes
    WHERE implied_probability <= 0 OR implied_probability >= 1
    UNION ALL
    SELECT 'silver_markets', 'polymarket_prices_valid', count(*) FROM markets
    WHERE yes_price < 0 OR yes_price > 1 OR yes_price + no_price < 0.95
       OR yes_price + no_price > 1.05
)
SELECT model, "check", failures, failures = 0 AS passed FROM checks"""
