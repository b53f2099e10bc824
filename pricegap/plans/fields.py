"""What the feeds' records hold, whether or not a column is declared for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.session import ensure_checkpoint_dir
from pricegap.sources.landing import MARKETS_SOURCE, ODDS_SOURCE, landed_records

# Paths of record values that bronze has columns or nested columns for.
BOOK = ["bookmakers"]
BOOK_MARKET = [*BOOK, "markets"]
BOOK_OUTCOME = [*BOOK_MARKET, "outcomes"]
KNOWN_LEAVES = {
    MARKETS_SOURCE: [["id"], ["question"], ["slug"], ["eventSlug"], ["endDate"], ["volumeNum"], ["liquidityNum"],
                     ["active"], ["closed"], ["outcomes"], ["outcomePrices"], ["oneDayPriceChange"]],
    ODDS_SOURCE: [["id"], ["sport_key"], ["sport_title"], ["commence_time"], ["home_team"], ["away_team"],
                  [*BOOK, "key"], [*BOOK, "title"], [*BOOK, "last_update"],
                  [*BOOK_MARKET, "key"], [*BOOK_MARKET, "last_update"],
                  [*BOOK_OUTCOME, "name"], [*BOOK_OUTCOME, "price"]],
}
# Known lists of objects: what their items hold is judged by its own path.
KNOWN_LISTS = {MARKETS_SOURCE: [], ODDS_SOURCE: [BOOK, BOOK_MARKET, BOOK_OUTCOME]}


def json_kind(value: Column) -> Column:
    """Kind of a variant: array, boolean, object, text, number, or null for JSON null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "text").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def members(value: Column) -> Column:
    """Keys and values of a JSON object, as array of structs; NULL for anything else."""
    return F.map_entries(F.try_variant_get(value, F.lit("$"), "map<string,variant>"))


def feed_fields(responses: DataFrame) -> DataFrame:
    """Every top-level field of the records that a load of ``responses`` stores.

    Per source and field, exactly as sent: how many records carry it, in how many it
    isn't null, the kinds of its values, and the first and last snapshot that has it."""
    found = None
    for source in (MARKETS_SOURCE, ODDS_SOURCE):
        records = landed_records(responses, source)
        fields = records.select(F.lit(source).alias("source"), "snapshot_ts", F.explode(members(F.col("record"))).alias("f"))
        found = fields if found is None else found.unionByName(fields)
    kind = json_kind(F.col("f.value"))
    return found.select("source", F.col("f.key").alias("field"), "snapshot_ts", kind.alias("kind")).groupBy(
        "source", "field").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind") != "null").alias("filled"),
            F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("types"),
            F.min("snapshot_ts").alias("first_snapshot"), F.max("snapshot_ts").alias("last_snapshot"))


def undeclared_values(records: DataFrame, source: str) -> DataFrame:
    """Every text, number, boolean and null that stored records hold outside the declared fields, at any depth.

    ``records`` are bronze rows of ``source`` with their ``record``.  ``path`` names the keys down to the value;
    the items of a list share its path.  Each round opens one level of nesting, and only what is nested further
    goes on to the next."""
    ensure_checkpoint_dir(records.sparkSession)
    known = F.array(*(F.array(*map(F.lit, path)) for path in KNOWN_LEAVES[source]))
    lists = F.array(*(F.array(*map(F.lit, path)) for path in KNOWN_LISTS[source])).cast("array<array<string>>")
    level = records.where(F.col("record").isNotNull()).select(
        "snapshot_ts", F.try_variant_get("record", F.lit("$.id"), "string").alias("record_id"),
        F.array().cast("array<string>").alias("path"), F.col("record").alias("value"))
    found = None
    while True:
        items = F.coalesce(F.try_variant_get("value", F.lit("$"), "array<variant>"), F.array("value"))
        opened = level.select("snapshot_ts", "record_id", "path", F.explode(items).alias("value"))
        opened = opened.withColumn("kind", json_kind(F.col("value")))
        member = opened.where("kind = 'object'").select(
            "snapshot_ts", "record_id", "path", F.explode(members(F.col("value"))).alias("m"))
        inner = member.select("snapshot_ts", "record_id", F.array_append("path", F.col("m.key")).alias("path"),
                              F.col("m.value").alias("value")).where(~F.array_contains(known, F.col("path")))
        leaves = opened.where(~F.col("kind").isin("object", "array") & ~F.array_contains(lists, F.col("path")))
        found = leaves if found is None else found.unionByName(leaves)
        nested = opened.where("kind = 'array'").select("snapshot_ts", "record_id", "path", "value")
        level = inner.unionByName(nested).checkpoint()
        if level.isEmpty():
            break
    text = F.when(F.col("kind").isin("text", "boolean"), F.try_variant_get("value", F.lit("$"), "string"))
    number = F.when(F.col("kind") == "number", F.try_variant_get("value", F.lit("$"), "double"))
    return found.select(F.lit(source).alias("source"), "snapshot_ts", "record_id", "path", "kind",
                        text.alias("text_value"), number.alias("number_value"))
