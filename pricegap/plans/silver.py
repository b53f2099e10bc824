"""Silver models: flat bookmaker quotes and parsed prediction markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.functions import (BINARY_OUTCOMES, extract_team, json_array_item,
                                json_string_array, parse_price)
from pricegap.operators import flatten_odds, join_child_tables, nest_split
from pricegap.schemas import ODDS_BRONZE_COLUMNS, QUOTE_COLUMNS, SILVER_MARKET_COLUMNS

# View of both odds layouts; ``silver_odds`` is that of the nested one alone.
ALL_ODDS_VIEW = "silver_odds_all_history"


def filter_valid_odds(quotes: DataFrame) -> DataFrame:
    """Keep prices strictly above 1.0 (NULL drops; NaN and infinity stay)."""
    return quotes.where(F.col("decimal_odds") > F.lit(1.0))


def silver_odds(events: DataFrame) -> DataFrame:
    """Flat quotes of nested bronze odds with implied probability.

    ``sport_key`` is the requested sport, not the event's own key."""
    return filter_valid_odds(flatten_odds(events)).select(*QUOTE_COLUMNS)


def silver_odds_split(roots: DataFrame, bookmakers: DataFrame, book_markets: DataFrame,
                      outcomes: DataFrame) -> DataFrame:
    """The same quotes from the split four-table layout; orphans vanish.

    The price filter is applied to the outcome table before its join, so
    invalid quotes are never shuffled."""
    return join_child_tables(roots, bookmakers, book_markets,
                             outcomes.where(F.col("price") > F.lit(1.0))).select(*QUOTE_COLUMNS)


def silver_odds_all_history(events: DataFrame, roots: DataFrame, bookmakers: DataFrame,
                            book_markets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Quotes over the whole odds history: split part plus nested part."""
    return silver_odds_split(roots, bookmakers, book_markets, outcomes).unionByName(
        silver_odds(events))


def merge_odds_history(events: DataFrame, roots: DataFrame, bookmakers: DataFrame,
                       book_markets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The whole odds history in nested form: the newer events as they are and the older
    ones rebuilt from the split layout, whatever their prices."""
    columns = [*ODDS_BRONZE_COLUMNS, "_dlt_load_id"]
    return events.select(*columns).unionByName(
        nest_split(roots, bookmakers, book_markets, outcomes).select(*columns))


def filter_open_markets(markets: DataFrame) -> DataFrame:
    """Active, unclosed markets; a NULL flag drops the row."""
    return markets.where(F.col("active") & ~F.col("closed"))


def filter_binary_markets(markets: DataFrame) -> DataFrame:
    """Markets whose outcomes text is exactly ``["Yes", "No"]``."""
    return markets.where(F.col("outcomes") == F.lit(BINARY_OUTCOMES))


def with_prices(markets: DataFrame) -> DataFrame:
    """Add ``yes_price`` and ``no_price`` parsed from ``outcome_prices``.

    The JSON text is parsed once per row; elements that are not plain
    decimal numbers, missing elements and malformed JSON give NULL."""
    parsed = markets.withColumn("_prices", json_string_array(F.col("outcome_prices")))
    return parsed.withColumns({"yes_price": parse_price(F.get("_prices", 0)),
                               "no_price": parse_price(F.get("_prices", 1))}).drop("_prices")


def filter_priced_markets(markets: DataFrame) -> DataFrame:
    """Markets whose Yes price parsed as a number; the No price may be NULL."""
    return markets.where(F.col("yes_price").isNotNull())


def parsed_markets(markets: DataFrame) -> DataFrame:
    """Open binary markets with a numeric Yes price, all columns kept.

    The cheap flag and text filters run before any JSON is parsed."""
    m = with_prices(filter_binary_markets(filter_open_markets(markets)))
    return (filter_priced_markets(m)
            .withColumns({"outcome_yes_label": json_array_item(F.col("outcomes"), 0),
                          "world_cup_team": extract_team(F.col("question"))}))


def silver_markets(markets: DataFrame) -> DataFrame:
    """Parsed open binary markets with the World Cup team of the question."""
    return parsed_markets(markets).select(*SILVER_MARKET_COLUMNS)


def filter_team_markets(markets: DataFrame) -> DataFrame:
    """Markets whose question named a World Cup team."""
    return markets.where(F.col("world_cup_team").isNotNull())
