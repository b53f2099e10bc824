"""Dashboard datasets over gold, silver and bronze.

Every report is a DataFrame plan.  The only value brought to the driver is
the single greatest date or instant that a "latest" filter compares with, so
the filter reaches the scan as a constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.functions import format_day, format_points, source_label
from pricegap.operators import latest_per_key, latest_rows, latest_value, top_k, top_n_per_group
from pricegap.plans.gold import OUTRIGHTS, WORLD_CUP_WINNER
from pricegap.plans.silver import filter_open_markets, filter_team_markets, with_prices


def sort_chronologically(df: DataFrame, *keys: str) -> DataFrame:
    """Order by the given keys ascending, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def sort_by_metric(df: DataFrame, metric: str) -> DataFrame:
    """Order by a metric descending (NULLs last), ties by team."""
    return df.orderBy(F.desc_nulls_last(metric), F.asc("team"))


def latest_time(df: DataFrame, column: str = "snapshot_ts"):
    """The newest timestamp or date of ``column`` as a literal (``None`` if empty)."""
    return latest_value(df, column)


def latest_day(gold: DataFrame) -> DataFrame:
    """All gold rows of the newest date overall (not each team's newest row)."""
    return latest_rows(gold, "snapshot_date")


def latest_snapshot(quotes: DataFrame, sport: str = WORLD_CUP_WINNER) -> DataFrame:
    """Quotes of ``sport`` at that sport's newest snapshot, over all bookmakers
    and market types."""
    return latest_rows(quotes.where(F.col("sport_key") == F.lit(sport)), "snapshot_ts")


def divergence_history(gold: DataFrame) -> DataFrame:
    """All gold rows by date and team."""
    return sort_chronologically(gold, "snapshot_date", "team")


def price_history(markets: DataFrame) -> DataFrame:
    """Yes price of every World Cup team market at every snapshot, in time order."""
    rows = filter_team_markets(markets).select("snapshot_ts",
                                               F.col("world_cup_team").alias("team"),
                                               "yes_price")
    return sort_chronologically(rows, "snapshot_ts")


def team_list(markets: DataFrame) -> DataFrame:
    """Distinct team names that have a price history, in code-point order."""
    teams = filter_team_markets(markets).select(F.col("world_cup_team").alias("team"))
    return teams.distinct().orderBy("team")


def latest_bookmaker_board(quotes: DataFrame, sport: str = WORLD_CUP_WINNER,
                           market: str = OUTRIGHTS) -> DataFrame:
    """Every bookmaker's raw probability per team at the sport's newest snapshot.

    The newest snapshot is taken over the sport before the market filter and
    across all bookmakers, so a book missing from it is absent and the board
    can be empty."""
    board = latest_snapshot(quotes, sport).where(F.col("market_type") == F.lit(market))
    return board.select("bookmaker", F.col("outcome_name").alias("team"), "implied_probability")


def count_teams(team: str = "team") -> Column:
    """Aggregate: distinct non-null teams, counted exactly."""
    return F.count_distinct(F.col(team))


def mean_vig(vig: str = "vig_share") -> Column:
    """Aggregate: mean of the (already rounded) vig shares."""
    return F.avg(F.col(vig))


def largest_divergence(abs_column: str = "abs_divergence", team_column: str = "team") -> Column:
    """Aggregate: ``struct(abs, team)`` of the row with the greatest absolute
    divergence; NaN counts as the greatest value and ties go to the first
    team by name.  Chosen with ``min_by`` over an ordering key, so it needs
    no second pass or join."""
    abs_divergence, team = F.col(abs_column), F.col(team_column)
    order_key = F.when(abs_divergence.isNotNull(), F.struct(
        F.when(F.isnan(abs_divergence), F.lit(0)).otherwise(F.lit(1)).alias("nan_last"),
        (-abs_divergence).alias("neg"), team.alias("team")))
    return F.min_by(F.struct(abs_divergence.alias("abs"), team.alias("team")), order_key)


def headline_metrics(gold: DataFrame) -> DataFrame:
    """One row about the newest gold day: date, teams, largest divergence, mean vig.

    The largest row is chosen inside the same aggregate with ``min_by`` over
    an ordering key (NaN first as the greatest value, then larger divergence,
    then smaller team), so no second pass or join is needed.  Empty gold
    gives one row with zero teams and NULLs."""
    latest = latest_day(gold)
    row = latest.agg(F.max("snapshot_date").alias("latest_date"),
                     count_teams().alias("teams_tracked"),
                     largest_divergence().alias("_top"),
                     mean_vig().alias("mean_vig"))
    return row.select(
        "latest_date", "teams_tracked",
        F.col("_top.abs").alias("largest_divergence"),
        F.col("_top.team").alias("largest_team"),
        "mean_vig",
        format_day(F.col("latest_date")).alias("latest_label"),
        format_points(F.col("_top.abs")).alias("largest_label"),
        format_points(F.col("mean_vig")).alias("mean_vig_label"))


def unpivot_sources(gold: DataFrame) -> DataFrame:
    """Melt the two probability columns into ``team, source, probability``."""
    return gold.unpivot(["team"], ["draftkings_prob", "polymarket_prob"], "source", "probability")


def source_comparison(gold: DataFrame) -> DataFrame:
    """The newest day in long form, labelled, highest probability first."""
    long = unpivot_sources(latest_day(gold))
    labelled = long.select("team", source_label(F.col("source")).alias("source"), "probability")
    return sort_by_metric(labelled, "probability")


def divergence_leaderboard(gold: DataFrame) -> DataFrame:
    """The newest day's teams by absolute divergence, largest first."""
    return (sort_by_metric(latest_day(gold), "abs_divergence")
            .select("team", "draftkings_prob", "polymarket_prob", "divergence"))


def _top_order() -> tuple:
    return (F.desc_nulls_last("polymarket_prob"), F.asc("team"))


def top_teams(gold: DataFrame, k: int = 4) -> DataFrame:
    """The k rows of the newest day the market rates highest, ranked 1..k.

    Rows are counted, not distinct teams."""
    ranked = top_k(latest_day(gold), _top_order(), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "team", "polymarket_prob")


def filter_teams(df: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Rows whose team is in a caller-given list, by exact name."""
    return df.where(F.col("team").isin(list(teams)))


def restrict_to_top_teams(df: DataFrame, top: DataFrame) -> DataFrame:
    """Rows whose team equals one of ``top``'s teams exactly.

    ``top`` is a top-k result (at most k rows), so broadcasting it is safe."""
    return df.join(F.broadcast(top.select("team").distinct()), "team", "left_semi").select(
        *df.columns)


def price_movement(markets: DataFrame, gold: DataFrame, teams: Sequence[str] | None = None,
                   k: int = 4) -> DataFrame:
    """Price history of chosen teams, by default the market's top k of the newest day."""
    history = price_history(markets)
    if teams is not None:
        return sort_chronologically(filter_teams(history, teams), "snapshot_ts")
    return sort_chronologically(restrict_to_top_teams(history, top_teams(gold, k)),
                                "snapshot_ts")


def bookmaker_comparison(quotes: DataFrame, gold: DataFrame, k: int = 6) -> DataFrame:
    """Each bookmaker's raw probability at the newest snapshot for the top k teams."""
    return restrict_to_top_teams(latest_bookmaker_board(quotes), top_teams(gold, k)).select(
        "bookmaker", "team", "implied_probability")


def top_markets_by_volume(markets: DataFrame, n: int = 300) -> DataFrame:
    """The n highest-volume open markets of each snapshot, capped exactly."""
    ranked = top_n_per_group(filter_open_markets(markets), ["snapshot_ts"],
                             [F.desc_nulls_last("volume_num"), F.asc("id")], n)
    return ranked.select("snapshot_ts", "id", "question", "volume_num",
                         F.col("rank").cast("int").alias("rank"))


def latest_market_state(markets: DataFrame) -> DataFrame:
    """Each market's rows at its own newest snapshot, with parsed prices."""
    latest = latest_per_key(markets, ["id"], "snapshot_ts")
    return with_prices(latest).select("id", "snapshot_ts", "question", "volume_num", "active",
                                      "closed", "yes_price", "no_price")
