"""Gold: vig-free bookmaker probabilities against prediction-market prices.

Vig is removed after the sport / bookmaker / market filters and before the
join, so teams the prediction market lacks still count in the denominator.
Daily values are unweighted means of per-snapshot values; the sources are
joined on day and a normalised team key, and rounding happens last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.functions import divergence, round_probability, team_key, vig_share
from pricegap.operators import daily_mean, with_group_share
from pricegap.plans.silver import filter_team_markets

WORLD_CUP_WINNER = "soccer_fifa_world_cup_winner"
OUTRIGHTS = "outrights"
HEAD_TO_HEAD = "h2h"
DEFAULT_BOOKMAKER = "draftkings"


def select_book(quotes: DataFrame, sport: str = WORLD_CUP_WINNER,
                bookmaker: str | None = DEFAULT_BOOKMAKER,
                market: str = OUTRIGHTS) -> DataFrame:
    """One competition and market type and, optionally, one bookmaker."""
    cond = (F.col("sport_key") == F.lit(sport)) & (F.col("market_type") == F.lit(market))
    if bookmaker is not None:
        cond = cond & (F.col("bookmaker") == F.lit(bookmaker))
    return quotes.where(cond)


def remove_vig(quotes: DataFrame, by: Sequence[str] = ("snapshot_ts",),
               name: str = "fair_prob") -> DataFrame:
    """Scale implied probabilities to sum to one within each ``by`` group."""
    return with_group_share(quotes, "implied_probability", list(by), name)


def fair_probabilities(quotes: DataFrame, sport: str = WORLD_CUP_WINNER,
                       bookmaker: str = DEFAULT_BOOKMAKER, market: str = OUTRIGHTS) -> DataFrame:
    """One bookmaker's vig-free probabilities per snapshot and team spelling."""
    book = select_book(quotes, sport, bookmaker, market)
    fair = remove_vig(book, ("snapshot_ts",))
    return fair.select("snapshot_ts", F.col("outcome_name").alias("team"),
                       F.col("implied_probability").alias("raw_prob"), "fair_prob")


def daily_book_mean(fair: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean vig-free and raw probability per UTC day, ``by`` and team spelling."""
    return daily_mean(fair, [*by, "team"], {"book_prob": "fair_prob", "raw_prob": "raw_prob"})


def daily_market_mean(markets: DataFrame) -> DataFrame:
    """Mean Yes price per UTC day and World Cup team spelling (silver input)."""
    teams = filter_team_markets(markets).select("snapshot_ts",
                                                F.col("world_cup_team").alias("team"),
                                                "yes_price")
    return daily_mean(teams, ["team"], {"market_prob": "yes_price"})


def match_teams(book_daily: DataFrame, market_daily: DataFrame) -> DataFrame:
    """Pair each book day-team with market day-teams of the same normalised name.

    Inner join: an unmatched team or a day with one source vanishes, and two
    market spellings of one team give two rows.  Both inputs are daily
    aggregates, so adaptive execution broadcasts the smaller one."""
    b = book_daily.withColumn("_team_key", team_key(F.col("team")))
    p = market_daily.select("snapshot_date", team_key(F.col("team")).alias("_team_key"),
                            "market_prob")
    return b.join(p, ["snapshot_date", "_team_key"], "inner")


def compare_daily(matched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rounded probabilities, divergence and vig share of matched pairs."""
    diff = divergence(F.col("book_prob"), F.col("market_prob"))
    return matched.select(
        "snapshot_date", *by, "team",
        round_probability(F.col("book_prob")).alias("book_prob"),
        round_probability(F.col("market_prob")).alias("market_prob"),
        round_probability(diff).alias("divergence"),
        round_probability(F.abs(diff)).alias("abs_divergence"),
        round_probability(vig_share(F.col("raw_prob"), F.col("book_prob"))).alias("vig_share"))


def daily_divergence(quotes: DataFrame, markets: DataFrame, sport: str = WORLD_CUP_WINNER,
                     bookmaker: str = DEFAULT_BOOKMAKER, market: str = OUTRIGHTS) -> DataFrame:
    """The gold table: per UTC day and team, one bookmaker against the market.

    ``quotes`` are silver odds and ``markets`` silver markets."""
    book = daily_book_mean(fair_probabilities(quotes, sport, bookmaker, market))
    out = compare_daily(match_teams(book, daily_market_mean(markets)))
    return out.select("snapshot_date", "team",
                      F.col("book_prob").alias("draftkings_prob"),
                      F.col("market_prob").alias("polymarket_prob"),
                      "divergence", "abs_divergence", "vig_share")


def book_fair_probabilities(quotes: DataFrame, sport: str = WORLD_CUP_WINNER,
                            market: str = OUTRIGHTS) -> DataFrame:
    """Every bookmaker's vig-free probabilities, normalised per snapshot and book."""
    book = select_book(quotes, sport, None, market).where(F.col("bookmaker").isNotNull())
    fair = remove_vig(book, ("snapshot_ts", "bookmaker"))
    return fair.select("snapshot_ts", "bookmaker", F.col("outcome_name").alias("team"),
                       F.col("implied_probability").alias("raw_prob"), "fair_prob")


def daily_divergence_by_bookmaker(quotes: DataFrame, markets: DataFrame,
                                  sport: str = WORLD_CUP_WINNER,
                                  market: str = OUTRIGHTS) -> DataFrame:
    """The gold comparison for every bookmaker at once."""
    book = daily_book_mean(book_fair_probabilities(quotes, sport, market), ["bookmaker"])
    return compare_daily(match_teams(book, daily_market_mean(markets)), ["bookmaker"])


def consensus_fair_probability(quotes: DataFrame, sport: str = WORLD_CUP_WINNER,
                               market: str = OUTRIGHTS) -> DataFrame:
    """Mean vig-free probability across bookmakers per snapshot and team."""
    fair = book_fair_probabilities(quotes, sport, market)
    return (fair.groupBy("snapshot_ts", "team")
            .agg(F.count_distinct("bookmaker").alias("books"),
                 F.avg("fair_prob").alias("consensus_prob")))


MATCH_GROUP = ("snapshot_ts", "sport_key", "home_team", "away_team", "bookmaker")


def match_fair_probabilities(quotes: DataFrame) -> DataFrame:
    """Vig-free head-to-head probabilities per snapshot, match and bookmaker."""
    h2h = quotes.where(F.col("market_type") == F.lit(HEAD_TO_HEAD))
    fair = remove_vig(h2h, MATCH_GROUP)
    return fair.select(*MATCH_GROUP, "outcome_name", "implied_probability", "fair_prob")


OVERROUND_GROUP = ("snapshot_ts", "sport_key", "home_team", "away_team", "bookmaker",
                   "market_type")


def bookmaker_overround(quotes: DataFrame) -> DataFrame:
    """Each bookmaker's margin per snapshot and event market: the sum of the
    implied probabilities it quotes (NULL keys group together)."""
    return (quotes.groupBy(*OVERROUND_GROUP)
            .agg(F.count(F.lit(1)).alias("outcomes"),
                 F.sum("implied_probability").alias("overround")))
