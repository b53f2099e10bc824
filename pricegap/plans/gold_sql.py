"""DuckDB statements of the gold datasets: vig-free probabilities, daily means and divergence.

Each statement runs over the bronze tables registered as views under their own
names and states what the Spark dataset of the same name returns; the tests
compare the two.  Spark code never uses them.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import (BOOK_DAILY_CTE, FAIR_CTE, GOLD_COLS, GOLD_CTE, MARKETS_CTE,
                                     MARKET_DAILY_CTE, QUOTES_CTE, TEAM_KEY, UTC_DATE)

FAIR_PROBABILITIES_SQL = f"WITH {QUOTES_CTE},{FAIR_CTE} SELECT * FROM fair"

DAILY_BOOK_MEAN_SQL = f"WITH {QUOTES_CTE},{FAIR_CTE},{BOOK_DAILY_CTE} SELECT * FROM book_daily"

DAILY_MARKET_MEAN_SQL = f"WITH {MARKETS_CTE},{MARKET_DAILY_CTE} SELECT * FROM market_daily"

DAILY_DIVERGENCE_SQL = f"WITH {GOLD_CTE} SELECT {GOLD_COLS} FROM gold"

DAILY_DIVERGENCE_BY_BOOKMAKER_SQL = f"""WITH {QUOTES_CTE},{MARKETS_CTE},{MARKET_DAILY_CTE},
books AS (
    SELECT snapshot_ts, bookmaker, outcome_name AS team, implied_probability AS raw_prob,
           sum(implied_probability) OVER (PARTITION BY snapshot_ts, bookmaker) AS total
    FROM quotes
    WHERE sport_key = 'soccer_fifa_world_cup_winner' AND market_type = 'outrights'
      AND bookmaker IS NOT NULL
),
books_daily AS (
    SELECT {UTC_DATE.format(ts='snapshot_ts')} AS snapshot_date, bookmaker, team,
           avg(CASE WHEN total = 0 THEN NULL ELSE raw_prob / total END) AS book_prob,
           avg(raw_prob) AS raw_prob
    FROM books GROUP BY 1, 2, 3
)
SELECT b.snapshot_date, b.bookmaker, b.team,
       round(b.book_prob, 4) AS book_prob, round(p.market_prob, 4) AS market_prob,
       round(b.book_prob - p.market_prob, 4) AS divergence,
       round(abs(b.book_prob - p.market_prob), 4) AS abs_divergence,
       round(b.raw_prob - b.book_prob, 4) AS vig_share
FROM books_daily b JOIN market_daily p
  ON b.snapshot_date = p.snapshot_date
 AND {TEAM_KEY.format(t='b.team')} = {TEAM_KEY.format(t='p.team')}"""

CONSENSUS_FAIR_PROBABILITY_SQL = f"""WITH {QUOTES_CTE},
books AS (
    SELECT snapshot_ts, bookmaker, outcome_name AS team, implied_probability AS p,
           sum(implied_probability) OVER (PARTITION BY snapshot_ts, bookmaker) AS total
    FROM quotes
    WHERE sport_key = 'soccer_fifa_world_cup_winner' AND market_type = 'outrights'
      AND bookmaker IS NOT NULL
)
SELECT snapshot_ts, team, count(DISTINCT bookmaker) AS books,
       avg(CASE WHEN total = 0 THEN NULL ELSE p / total END) AS consensus_prob
FROM books GROUP BY 1, 2"""

MATCH_FAIR_PROBABILITIES_SQL = f"""WITH {QUOTES_CTE},
h2h AS (
    SELECT *, sum(implied_probability) OVER (
               PARTITION BY snapshot_ts, sport_key, home_team, away_team, bookmaker) AS total
    FROM quotes WHERE market_type = 'h2h'
)
SELECT snapshot_ts, sport_key, home_team, away_team, bookmaker, outcome_name,
       implied_probability,
       CASE WHEN total = 0 THEN NULL ELSE implied_probability / total END AS fair_prob
FROM h2h"""

BOOKMAKER_OVERROUND_SQL = f"""WITH {QUOTES_CTE}
SELECT snapshot_ts, sport_key, home_team, away_team, bookmaker, market_type,
       count(*) AS outcomes, sum(implied_probability) AS overround
FROM quotes GROUP BY 1, 2, 3, 4, 5, 6"""
