"""Declared schemas of the bronze feeds and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

OUTCOME = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
])
BOOK_MARKET = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("last_update", T.TimestampType()),
    T.StructField("outcomes", T.ArrayType(OUTCOME)),
])
BOOKMAKER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("last_update", T.TimestampType()),
    T.StructField("markets", T.ArrayType(BOOK_MARKET)),
])
BOOKMAKERS = T.ArrayType(BOOKMAKER)

# One event of the odds feed's JSON body, with the feed's own field names.
ODDS_EVENT_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sport_key", T.StringType()),
    T.StructField("sport_title", T.StringType()),
    T.StructField("commence_time", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("bookmakers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("markets", T.ArrayType(T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("last_update", T.StringType()),
            T.StructField("outcomes", T.ArrayType(T.StructType([
                T.StructField("name", T.StringType()),
                T.StructField("price", T.VariantType()),  # one odd price doesn't cost the others
            ]))),
        ]))),
    ]))),
])

# One market record of the prediction-market feed's JSON body (camelCase as
# sent).  Numbers are declared as doubles so whole numbers and fractions of
# later snapshots share one type.
MARKET_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("eventSlug", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("volumeNum", T.DoubleType()),
    T.StructField("liquidityNum", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("outcomes", T.StringType()),
    T.StructField("outcomePrices", T.StringType()),
    T.StructField("oneDayPriceChange", T.DoubleType()),
])

LANDED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_ts", T.StringType()),
    T.StructField("sport_key", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("request_offset", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

QUOTE_COLUMNS = ["snapshot_ts", "sport_key", "home_team", "away_team", "bookmaker",
                 "market_type", "outcome_name", "decimal_odds", "implied_probability"]

SILVER_MARKET_COLUMNS = ["snapshot_ts", "question", "slug", "end_date", "volume_num",
                         "outcome_yes_label", "yes_price", "no_price", "world_cup_team"]

GOLD_COLUMNS = ["snapshot_date", "team", "draftkings_prob", "polymarket_prob",
                "divergence", "abs_divergence", "vig_share"]

GOLD = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("team", T.StringType()),
    T.StructField("draftkings_prob", T.DoubleType()),
    T.StructField("polymarket_prob", T.DoubleType()),
    T.StructField("divergence", T.DoubleType()),
    T.StructField("abs_divergence", T.DoubleType()),
    T.StructField("vig_share", T.DoubleType()),
])

MARKET_BRONZE_COLUMNS = ["id", "snapshot_ts", "question", "slug", "event_slug", "end_date",
                         "volume_num", "liquidity_num", "active", "closed", "outcomes",
                         "outcome_prices", "one_day_price_change"]

ODDS_BRONZE_COLUMNS = ["id", "snapshot_ts", "sport_key_requested", "market_requested",
                       "sport_key", "sport_title", "commence_time", "home_team",
                       "away_team", "bookmakers"]

# The older odds history: four tables linked by row id and parent id.
SPLIT_SCHEMAS = {
    "odds_roots": "_dlt_id string, _dlt_load_id string, snapshot_ts timestamp, sport_key_requested string, "
                  "market_requested string, id string, sport_key string, sport_title string, "
                  "commence_time timestamp, home_team string, away_team string",
    "odds_bookmakers": "_dlt_id string, _dlt_parent_id string, _dlt_list_idx bigint, key string, title string, "
                       "last_update timestamp",
    "odds_book_markets": "_dlt_id string, _dlt_parent_id string, _dlt_list_idx bigint, key string, "
                         "last_update timestamp",
    "odds_outcomes": "_dlt_id string, _dlt_parent_id string, _dlt_list_idx bigint, name string, price double",
}
