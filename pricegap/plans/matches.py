"""Head-to-head matches across bookmakers: how their view moved, and where prices guarantee a profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegap.plans.gold import HEAD_TO_HEAD

DRAW = "Draw"
# A smaller margin than this is rounding noise of the prices' inverses.
NO_PROFIT = 1e-9


def sure_bets(quotes: DataFrame) -> DataFrame:
    """Matches whose best prices, taken from different bookmakers, pay more than the stakes whoever wins.

    One row per outcome: the bookmaker to use, and the share of the stake that makes all outcomes pay the
    same.  Soccer matches need a price for the draw too.  The best price of each outcome is found while the
    quotes are aggregated, so at most three rows of a match meet."""
    match = ["snapshot_ts", "sport_key", "home_team", "away_team"]
    home, away, name, odds = (F.col(c) for c in ("home_team", "away_team", "outcome_name", "decimal_odds"))
    outcomes = F.when(F.startswith("sport_key", F.lit("soccer")), F.array(home, away, F.lit(DRAW))).otherwise(
        F.array(home, away))
    usable = quotes.where((F.col("market_type") == HEAD_TO_HEAD) & (home != away) & ~F.isnan(odds)
                          & (odds < float("inf")) & F.array_contains(outcomes, name))
    best = usable.groupBy(*match, "outcome_name").agg(F.min(F.struct(
        (-odds).alias("odds"), F.col("bookmaker").isNull().alias("unnamed"), "bookmaker")).alias("best"))
    whole = Window.partitionBy(*match)
    best = best.select(*match, "outcome_name", "best.bookmaker", (-F.col("best.odds")).alias("decimal_odds"),
                       F.size(F.array_distinct(outcomes)).alias("needed"))
    total = F.sum(1 / F.col("decimal_odds")).over(whole)
    priced = best.withColumns({"total": total, "priced": F.count(F.lit(1)).over(whole)})
    return priced.where((F.col("priced") == F.col("needed")) & (F.col("total") < 1 - NO_PROFIT)).select(
        *match, "outcome_name", "bookmaker", "decimal_odds",
        (1 / F.col("decimal_odds") / F.col("total")).alias("stake_share"), (1 / F.col("total") - 1).alias("profit"))


def line_movement(events: DataFrame) -> DataFrame:
    """Margin-free consensus probability of each outcome at a match's first and last snapshot before its start.

    ``events`` is the nested odds history.  Only bookmakers that price every outcome known at a snapshot
    count there, each with its best price per outcome."""
    soon = events.where((F.col("market_requested") == HEAD_TO_HEAD) & (F.col("snapshot_ts") < F.col("commence_time")))
    books = soon.select(F.col("sport_key_requested").alias("sport_key"), "id", "snapshot_ts", F.explode("bookmakers").alias("b"))
    markets = books.select("sport_key", "id", "snapshot_ts", F.col("b.key").alias("bookmaker"),
                           F.explode("b.markets").alias("m")).where(F.col("m.key") == HEAD_TO_HEAD)
    prices = markets.select("sport_key", "id", "snapshot_ts", "bookmaker", F.inline("m.outcomes")).where(
        (F.col("price") > 1) & ~F.isnan("price") & (F.col("price") < float("inf")))
    quotes = prices.groupBy("sport_key", "id", "snapshot_ts", "bookmaker", F.col("name").alias("outcome_name")).agg(
        F.max("price").alias("price"))

    # One match at one snapshot is a small group, which all windows share.
    moment = Window.partitionBy("sport_key", "id", "snapshot_ts")
    own = Window.partitionBy("sport_key", "id", "snapshot_ts", "bookmaker")
    ranked = quotes.withColumn("outcome", F.dense_rank().over(moment.orderBy("outcome_name")))
    full = ranked.withColumns({"known": F.max("outcome").over(moment), "priced": F.count(F.lit(1)).over(own),
                               "prob": 1 / F.col("price") / F.sum(1 / F.col("price")).over(own)}).where("priced = known")
    lines = full.groupBy("sport_key", "id", "outcome_name", "snapshot_ts").agg(F.avg("prob").alias("prob"))
    moved = lines.groupBy("sport_key", "id", "outcome_name").agg(
        F.min(F.struct("snapshot_ts", "prob")).alias("opening"), F.max(F.struct("snapshot_ts", "prob")).alias("closing"))
    return moved.select("sport_key", "id", "outcome_name", F.col("opening.snapshot_ts").alias("opening_ts"),
                        F.col("closing.snapshot_ts").alias("closing_ts"), F.col("opening.prob").alias("opening_prob"),
                        F.col("closing.prob").alias("closing_prob"),
                        (F.col("closing.prob") - F.col("opening.prob")).alias("movement"))
