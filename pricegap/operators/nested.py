"""Nested odds documents: flattening, the split four-table layout, counts.

A bronze odds event nests bookmakers > markets > outcomes.  The older part of
the history is stored split into four linked tables (events, bookmakers,
markets, outcomes) joined by row id and parent id.  Both forms flatten to the
same quote rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegap.functions import implied_probability, is_valid_price
from pricegap.schemas import BOOK_MARKET, BOOKMAKER, BOOKMAKERS, QUOTE_COLUMNS

def _event_columns() -> list:
    return ["snapshot_ts", F.col("sport_key_requested").alias("sport_key"),
            "home_team", "away_team"]


_EVENT_NAMES = ["snapshot_ts", "sport_key", "home_team", "away_team"]


def flatten_odds(events: DataFrame) -> DataFrame:
    """One row per outcome of nested bronze odds, before any price filter.

    Three inner explodes: an event, bookmaker or market with an empty or NULL
    list contributes nothing.  This is a narrow (shuffle-free) operation, and
    only the nested fields it reads are scanned."""
    books = events.select(*_event_columns(), F.explode("bookmakers").alias("b"))
    markets = books.select(*_EVENT_NAMES, F.col("b.key").alias("bookmaker"),
                           F.explode("b.markets").alias("m"))
    outcomes = markets.select(*_EVENT_NAMES, "bookmaker", F.col("m.key").alias("market_type"),
                              F.explode("m.outcomes").alias("o"))
    return outcomes.select(*_EVENT_NAMES, "bookmaker", "market_type",
                           F.col("o.name").alias("outcome_name"),
                           F.col("o.price").alias("decimal_odds"),
                           implied_probability(F.col("o.price")).alias("implied_probability"))


def _market_context(roots: DataFrame, bookmakers: DataFrame, book_markets: DataFrame) -> DataFrame:
    """Market-grain rows carrying their bookmaker and event columns.

    Joining the three small parent tables first means the outcome table,
    by far the largest, is shuffled only once.  The joins start from the roots,
    so a filter on them reduces every later step."""
    r = roots.select(F.col("_dlt_id").alias("_root_id"), "snapshot_ts",
                     F.col("sport_key_requested").alias("sport_key"), "home_team", "away_team")
    b = bookmakers.select(F.col("_dlt_id").alias("_book_id"),
                          F.col("_dlt_parent_id").alias("_root_id"),
                          F.col("key").alias("bookmaker"))
    m = book_markets.select(F.col("_dlt_id").alias("_market_id"),
                            F.col("_dlt_parent_id").alias("_book_id"),
                            F.col("key").alias("market_type"))
    return r.join(b, "_root_id").join(m, "_book_id")


def join_child_tables(roots: DataFrame, bookmakers: DataFrame, book_markets: DataFrame,
                      outcomes: DataFrame) -> DataFrame:
    """Flatten the split layout into quote rows (all prices kept).

    Inner joins by parent id: orphans, and children of orphans, vanish."""
    ctx = _market_context(roots, bookmakers, book_markets)
    o = outcomes.select(F.col("_dlt_parent_id").alias("_market_id"),
                        F.col("name").alias("outcome_name"),
                        F.col("price").alias("decimal_odds"))
    return (o.join(ctx, "_market_id")
            .select(*_EVENT_NAMES, "bookmaker", "market_type", "outcome_name", "decimal_odds",
                    implied_probability(F.col("decimal_odds")).alias("implied_probability")))


def split_nested(events: DataFrame, row_id: str) -> dict[str, DataFrame]:
    """Split nested bronze odds into four linked tables.

    ``row_id`` names a column that is unique per event row.  Child ids are hashes of the
    parent id, the list field and the position, so they are deterministic and
    need no shuffle; ``_dlt_list_idx`` is the position from 0."""
    root_id = F.md5(F.col(row_id).cast("string"))
    scalar = [c for c in events.columns if c not in ("bookmakers", row_id)]
    with_id = events.withColumn("_dlt_id", root_id)
    roots = with_id.select("_dlt_id", *scalar)

    def child_id(parent: str, field: str) -> Column:
        return F.md5(F.concat_ws("/", F.col(parent), F.lit(field), F.col("_dlt_list_idx")))

    books_x = with_id.select(F.col("_dlt_id").alias("_dlt_parent_id"),
                             F.posexplode("bookmakers").alias("_dlt_list_idx", "b"))
    books_x = books_x.withColumn("_dlt_id", child_id("_dlt_parent_id", "bookmakers"))
    bookmakers = books_x.select("_dlt_id", "_dlt_parent_id",
                                F.col("_dlt_list_idx").cast("bigint").alias("_dlt_list_idx"),
                                F.col("b.key").alias("key"), F.col("b.title").alias("title"),
                                F.col("b.last_update").alias("last_update"))

    mkts_x = books_x.select(F.col("_dlt_id").alias("_dlt_parent_id"),
                            F.posexplode("b.markets").alias("_dlt_list_idx", "m"))
    mkts_x = mkts_x.withColumn("_dlt_id", child_id("_dlt_parent_id", "markets"))
    book_markets = mkts_x.select("_dlt_id", "_dlt_parent_id",
                                 F.col("_dlt_list_idx").cast("bigint").alias("_dlt_list_idx"),
                                 F.col("m.key").alias("key"),
                                 F.col("m.last_update").alias("last_update"))

    outs_x = mkts_x.select(F.col("_dlt_id").alias("_dlt_parent_id"),
                           F.posexplode("m.outcomes").alias("_dlt_list_idx", "o"))
    outcomes = outs_x.select(child_id("_dlt_parent_id", "outcomes").alias("_dlt_id"),
                             "_dlt_parent_id",
                             F.col("_dlt_list_idx").cast("bigint").alias("_dlt_list_idx"),
                             F.col("o.name").alias("name"), F.col("o.price").alias("price"))
    return {"odds_roots": roots, "odds_bookmakers": bookmakers,
            "odds_book_markets": book_markets, "odds_outcomes": outcomes}


def _children(child: DataFrame, value: Column) -> DataFrame:
    """Each parent's children as one list, in the order of their positions, ties by row id."""
    item = F.struct("_dlt_list_idx", "_dlt_id", value.alias("value"))
    return child.groupBy(F.col("_dlt_parent_id").alias("_parent")).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda c: c["value"]).alias("_items"))


def nest_split(roots: DataFrame, bookmakers: DataFrame, book_markets: DataFrame,
               outcomes: DataFrame) -> DataFrame:
    """Rebuild nested odds events from the four linked tables, one row per root.

    Lists grow from the bottom up, so each table is shuffled once, by its parent.
    A parent without children gets an empty list, gaps in the positions close up, and
    children without a parent vanish with everything below them."""
    def with_items(parents: DataFrame, children: DataFrame, kind: T.DataType) -> DataFrame:
        joined = parents.join(children, parents["_dlt_id"] == children["_parent"], "left")
        return joined.withColumn("_items", F.coalesce(F.col("_items").cast(kind), F.array().cast(kind)))

    quotes = _children(outcomes, F.struct("name", "price"))
    markets = with_items(book_markets, quotes, BOOK_MARKET["outcomes"].dataType)
    markets = _children(markets, F.struct("key", "last_update", F.col("_items").alias("outcomes")))
    books = with_items(bookmakers, markets, BOOKMAKER["markets"].dataType)
    books = _children(books, F.struct("key", "title", "last_update", F.col("_items").alias("markets")))
    events = with_items(roots, books, BOOKMAKERS)
    return events.withColumn("bookmakers", F.col("_items")).drop("_dlt_id", "_parent", "_items")


def _len(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def nested_sizes(events: DataFrame) -> DataFrame:
    """Per nested event: bookmaker entries, outcome entries and valid outcomes.

    Counted with higher-order functions inside the row, so no explode and no
    shuffle is needed."""
    empty_books = F.array().cast(events.schema["bookmakers"].dataType)

    def per_market(pred):
        def count_market(m):
            outs = m["outcomes"]
            return _len(outs) if pred is None else _len(F.filter(outs, pred))
        return count_market

    def sum_quotes(pred):
        return F.aggregate(
            F.coalesce(F.col("bookmakers"), empty_books), F.lit(0).cast("bigint"),
            lambda acc, b: acc + F.aggregate(
                F.coalesce(b["markets"], F.array().cast(
                    events.schema["bookmakers"].dataType.elementType["markets"].dataType)),
                F.lit(0).cast("bigint"),
                lambda a2, m: a2 + per_market(pred)(m).cast("bigint")))

    return events.select(
        "snapshot_ts", "sport_key_requested",
        _len(F.col("bookmakers")).cast("bigint").alias("books"),
        sum_quotes(None).alias("quotes"),
        sum_quotes(lambda o: is_valid_price(o["price"])).alias("valid_quotes"))


def split_sizes(roots: DataFrame, bookmakers: DataFrame, book_markets: DataFrame,
                outcomes: DataFrame) -> DataFrame:
    """Per root event of the split layout: the same counts as ``nested_sizes``.

    Outcomes are pre-aggregated to one row per market before they are joined
    to their parents, so the largest table is reduced before any shuffle of
    joined rows.  Roots without children count with zero entries."""
    per_market = (outcomes.groupBy(F.col("_dlt_parent_id").alias("_market_id"))
                  .agg(F.count(F.lit(1)).alias("quotes"),
                       F.count_if(is_valid_price(F.col("price"))).alias("valid_quotes")))
    m = book_markets.select(F.col("_dlt_id").alias("_market_id"),
                            F.col("_dlt_parent_id").alias("_book_id"))
    per_book = (m.join(per_market, "_market_id")
                .groupBy("_book_id").agg(F.sum("quotes").alias("quotes"),
                                         F.sum("valid_quotes").alias("valid_quotes")))
    b = bookmakers.select(F.col("_dlt_id").alias("_book_id"),
                          F.col("_dlt_parent_id").alias("_root_id"))
    per_root = (b.join(per_book, "_book_id", "left")
                .groupBy("_root_id").agg(F.count(F.lit(1)).alias("books"),
                                         F.coalesce(F.sum("quotes"), F.lit(0)).alias("quotes"),
                                         F.coalesce(F.sum("valid_quotes"), F.lit(0))
                                         .alias("valid_quotes")))
    r = roots.select(F.col("_dlt_id").alias("_root_id"), "snapshot_ts", "sport_key_requested")
    return (r.join(per_root, "_root_id", "left")
            .select("snapshot_ts", "sport_key_requested",
                    F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
                    F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
                    F.coalesce("valid_quotes", F.lit(0)).cast("bigint").alias("valid_quotes")))


def orphan_counts(roots: DataFrame, bookmakers: DataFrame, book_markets: DataFrame,
                  outcomes: DataFrame) -> DataFrame:
    """Rows of each child table whose parent is missing (``orphans``) and rows
    not reachable from any root through unbroken links (``lost``).

    Each child table is left-joined to the ids of its parent table and to the
    ids of its reachable parents; ids are unique, so the joins cannot fan out.
    A NULL parent id is an orphan."""
    root_ids = roots.select(F.col("_dlt_id").alias("_pid"))
    book_ids = bookmakers.select(F.col("_dlt_id").alias("_pid"))
    market_ids = book_markets.select(F.col("_dlt_id").alias("_pid"))

    reach_books = (bookmakers.select(F.col("_dlt_id").alias("_pid"),
                                     F.col("_dlt_parent_id").alias("_up"))
                   .join(root_ids.withColumnRenamed("_pid", "_up"), "_up", "left_semi")
                   .select("_pid"))
    reach_markets = (book_markets.select(F.col("_dlt_id").alias("_pid"),
                                         F.col("_dlt_parent_id").alias("_up"))
                     .join(reach_books.withColumnRenamed("_pid", "_up"), "_up", "left_semi")
                     .select("_pid"))

    def count(name: str, child: DataFrame, parents: DataFrame, reachable: DataFrame) -> DataFrame:
        c = child.select(F.col("_dlt_parent_id").alias("_pid"))
        found = parents.withColumn("_found", F.lit(True))
        reached = reachable.withColumn("_reached", F.lit(True))
        return (c.join(found, "_pid", "left").join(reached, "_pid", "left")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("_found").isNull()).alias("orphans"),
                     F.count_if(F.col("_reached").isNull()).alias("lost"))
                .select(F.lit(name).alias("table_name"), "rows", "orphans", "lost"))

    return (count("odds_bookmakers", bookmakers, root_ids, root_ids)
            .unionByName(count("odds_book_markets", book_markets, book_ids, reach_books))
            .unionByName(count("odds_outcomes", outcomes, market_ids, reach_markets)))


__all__ = ["flatten_odds", "join_child_tables", "split_nested", "nest_split", "nested_sizes", "split_sizes",
           "orphan_counts", "QUOTE_COLUMNS"]
