"""DuckDB statements of the silver models: flat quotes and parsed markets.

Each statement runs over the bronze tables registered as views under their own
names and states what the Spark dataset of the same name returns; the tests
compare the two.  Spark code never uses them.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import (MARKETS_CTE, MARKET_COLS, NESTED_QUOTES_CTE, QUOTES_CTE,
                                     QUOTE_COLS, SPLIT_QUOTES_CTE)

FLATTEN_ODDS_SQL = f"WITH {NESTED_QUOTES_CTE} SELECT {QUOTE_COLS} FROM nested_quotes"

SILVER_ODDS_SQL = (f"WITH {NESTED_QUOTES_CTE} SELECT {QUOTE_COLS} FROM nested_quotes "
                   "WHERE decimal_odds > 1.0")

SILVER_ODDS_SPLIT_SQL = (f"WITH {SPLIT_QUOTES_CTE} SELECT {QUOTE_COLS} FROM split_quotes "
                         "WHERE decimal_odds > 1.0")

SILVER_ODDS_ALL_HISTORY_SQL = f"WITH {QUOTES_CTE} SELECT {QUOTE_COLS} FROM quotes"

SILVER_MARKETS_SQL = f"WITH {MARKETS_CTE} SELECT {MARKET_COLS} FROM markets"
