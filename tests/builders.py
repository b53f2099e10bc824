"""Small bronze frames built row by row for hand-checked tests.

The rows are invented for the tests: teams, bookmakers and prices are chosen
so that every expected value can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from pricegap.schemas import BOOKMAKERS

UTC = dt.timezone.utc

ODDS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("sport_key_requested", T.StringType()),
    T.StructField("market_requested", T.StringType()),
    T.StructField("sport_key", T.StringType()),
    T.StructField("sport_title", T.StringType()),
    T.StructField("commence_time", T.TimestampType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("bookmakers", BOOKMAKERS),
    T.StructField("_dlt_load_id", T.StringType()),
])

MARKET_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("question", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("event_slug", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("volume_num", T.DoubleType()),
    T.StructField("liquidity_num", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("outcomes", T.StringType()),
    T.StructField("outcome_prices", T.StringType()),
    T.StructField("one_day_price_change", T.DoubleType()),
    T.StructField("_dlt_load_id", T.StringType()),
])


def ts(text: str) -> dt.datetime:
    """An instant from ``YYYY-MM-DD HH:MM`` read as UTC."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def book(key: str, at: dt.datetime, market: str, prices: dict[str, float | None]):
    outcomes = [(name, price) for name, price in prices.items()]
    return (key, key.title(), at, [(market, at, outcomes)])


def odds_event(at: str, books: list, sport: str = "soccer_fifa_world_cup_winner",
               market: str = "outrights", event_id: str = "winner",
               home: str | None = None, away: str | None = None):
    when = ts(at)
    return (event_id, when, sport, market, sport, sport, when, home, away,
            [book(k, when, mk, p) for k, mk, p in books], "1")


def market(at: str, team_question: str | None, yes: str, no: str | None = None,
           market_id: str = "m", volume: float = 100.0, active: bool | None = True,
           closed: bool | None = False, outcomes: str = '["Yes", "No"]',
           prices: str | None = None):
    """One prediction-market row; ``prices`` overrides the price JSON text."""
    if prices is None:
        prices = f'["{yes}", "{no}"]' if no is not None else f'["{yes}"]'
    return (market_id, ts(at), team_question, market_id, "fifa-world-cup-2026", "rules",
            ts("2026-07-19 20:00"), volume, 10.0, active, closed, outcomes, prices, None, "1")


def question(team: str) -> str:
    return f"Will {team} win the 2026 FIFA World Cup?"


def odds_frame(spark, rows):
    return spark.createDataFrame(rows, ODDS_SCHEMA)


def market_frame(spark, rows):
    return spark.createDataFrame(rows, MARKET_SCHEMA)
