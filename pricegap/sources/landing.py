"""Landed HTTP responses: triage, parsing into bronze rows, quota headers.

Each landed row is one HTTP response of a collector run.  A run is one
``(source, snapshot_ts text)``.  Parsing happens on executors with declared
schemas; nothing here needs the network or the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegap.functions import header_value, parse_snapshot_time
from pricegap.schemas import MARKET_BRONZE_COLUMNS, MARKET_JSON, ODDS_EVENT_JSON

MARKETS_SOURCE = "markets"
ODDS_SOURCE = "odds"
# Odds statuses that mean "this sport is not offered right now": skip, not fail.
SKIP_STATUSES = (404, 422)
# Characters of a skipped response's body kept as its reason.
REASON_CHARS = 120


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id`` (repeated deliveries are identical copies).

    Deduplication aggregates map-side first, so a response delivered many
    times is reduced before the shuffle."""
    return responses.dropDuplicates(["response_id"])


def action_of(source, status, skip=SKIP_STATUSES):
    return (F.when((source == F.lit(ODDS_SOURCE)) & status.isin(*skip), F.lit("skip"))
            .when(status >= F.lit(400), F.lit("fail"))
            .otherwise(F.lit("load")))


def triage_responses(responses: DataFrame, skip=SKIP_STATUSES) -> DataFrame:
    """Label each distinct response ``load``, ``skip`` or ``fail``.

    Only the odds feed skips (404/422 mean the sport is out of season); any
    other status of 400 or above fails its run.  A skipped response keeps the
    first 120 characters of its body as the reason."""
    r = distinct_responses(responses)
    action = action_of(F.col("source"), F.col("status"), skip)
    return r.select("response_id", "source", "status", action.alias("action"),
                    F.when(action == F.lit("skip"), F.substring("body", 1, REASON_CHARS))
                    .alias("reason"))


def loadable_responses(responses: DataFrame, source: str, skip=SKIP_STATUSES) -> DataFrame:
    """Status-200 responses of ``source`` whose run has no failing response.

    A run with a failing response is quarantined as a whole; the failing runs
    are a small set, found by one aggregate and removed with an anti join.
    Repeated deliveries go last, so only bodies that will load are shuffled."""
    r = responses.where(F.col("source") == F.lit(source))
    action = action_of(F.col("source"), F.col("status"), skip)
    failed = (r.where(action == F.lit("fail")).select("snapshot_ts").distinct())
    return distinct_responses(r.where(F.col("status") == F.lit(200))
                              .join(failed, "snapshot_ts", "left_anti"))


def _ts(c):
    return parse_snapshot_time(c)


def landed_records(responses: DataFrame, source: str) -> DataFrame:
    """One row per JSON record of each loadable response, the record as sent.

    ``record`` is a variant, so every field is kept at any depth and with its own
    type, whether or not a column is declared for it."""
    ok = loadable_responses(responses, source)
    parsed = F.from_json("body", "array<variant>", {"allowNonNumericNumbers": "true"})
    return ok.select(_ts(F.col("snapshot_ts")).alias("snapshot_ts"), "response_id", "sport_key", "market",
                     F.explode(parsed).alias("record"))


def _fields(schema: T.StructType) -> list[Column]:
    """Declared top-level fields of ``record``; NULL where missing or of a type that doesn't convert."""
    return [F.try_variant_get("record", F.lit(f"$.{f.name}"), f.dataType.simpleString()).alias(f.name) for f in schema]


def read_market_snapshots(responses: DataFrame) -> DataFrame:
    """One bronze market row per record of each loadable markets page.

    camelCase fields are snake-cased; text is kept byte for byte; an empty page
    adds nothing.  Extra columns ride along for storage: ``description``,
    ``response_id`` and the whole ``record``."""
    records = landed_records(responses, MARKETS_SOURCE)
    rows = normalize_schema(records.select("snapshot_ts", "response_id", *_fields(MARKET_JSON), "record"),
                            timestamps=("endDate",))
    return rows.select(*MARKET_BRONZE_COLUMNS, "description", "response_id", "record")


def snake_case(name: str) -> str:
    """``volumeNum`` becomes ``volume_num``; snake-case names stay as they are."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def normalize_schema(df: DataFrame, timestamps=()) -> DataFrame:
    """Snake-case every top-level column name and read the named ISO-8601
    text columns (with their offsets) as instants; other values keep the
    types their declared schema gave them."""
    return df.select(*[(_ts(F.col(c)) if c in timestamps else F.col(c)).alias(snake_case(c))
                       for c in df.columns])


def _typed_bookmakers(books):
    def outcome(o):
        return F.when(o.isNull(), F.lit(None)).otherwise(F.struct(
            o["name"].alias("name"), F.try_variant_get(o["price"], F.lit("$"), "double").alias("price")))

    def market(m):
        return F.when(m.isNull(), F.lit(None)).otherwise(F.struct(
            m["key"].alias("key"), _ts(m["last_update"]).alias("last_update"),
            F.transform(m["outcomes"], outcome).alias("outcomes")))

    def book(b):
        return F.when(b.isNull(), F.lit(None)).otherwise(F.struct(
            b["key"].alias("key"), b["title"].alias("title"),
            _ts(b["last_update"]).alias("last_update"),
            F.transform(b["markets"], market).alias("markets")))

    return F.transform(books, book)


def read_odds_snapshots(responses: DataFrame) -> DataFrame:
    """One nested bronze odds row per event of each loadable odds response.

    Tagged with the requested sport and market; list order, empty lists and
    NULL prices are kept, the JSON number ``Infinity`` reads as +inf, and a price
    that is no number is NULL.  ``response_id`` and the whole ``record`` ride along."""
    records = landed_records(responses, ODDS_SOURCE)
    ev = records.select("snapshot_ts", F.col("sport_key").alias("sport_key_requested"),
                        F.col("market").alias("market_requested"), "response_id", "record", *_fields(ODDS_EVENT_JSON))
    return ev.select("id", "snapshot_ts", "sport_key_requested", "market_requested",
                     "sport_key", "sport_title",
                     _ts(F.col("commence_time")).alias("commence_time"),
                     "home_team", "away_team",
                     _typed_bookmakers(F.col("bookmakers")).alias("bookmakers"),
                     "response_id", "record")


def quota_usage(responses: DataFrame) -> DataFrame:
    """API credits used and remaining per odds response below status 400.

    Header names match without regard to case; a missing header or map gives
    ``?``; values are the header text unchanged."""
    r = distinct_responses(responses.where((F.col("source") == F.lit(ODDS_SOURCE))
                                           & (F.col("status") < F.lit(400))))
    return r.select("response_id", _ts(F.col("snapshot_ts")).alias("snapshot_ts"), "sport_key",
                    header_value(F.col("headers"), "x-requests-used").alias("credits_used"),
                    header_value(F.col("headers"), "x-requests-remaining")
                    .alias("credits_remaining"))
