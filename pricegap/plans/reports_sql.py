"""DuckDB statements of the dashboard reports over gold, silver and bronze.

Each statement runs over the bronze tables registered as views under their own
names and states what the Spark dataset of the same name returns; the tests
compare the two.  Spark code never uses them.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import GOLD_COLS, GOLD_CTE, JSON_ITEM, MARKETS_CTE, PRICE, QUOTES_CTE

DIVERGENCE_HISTORY_SQL = (f"WITH {GOLD_CTE} SELECT {GOLD_COLS} FROM gold "
                          "ORDER BY snapshot_date NULLS LAST, team NULLS LAST")

PRICE_HISTORY_SQL = (f"WITH {MARKETS_CTE} SELECT snapshot_ts, world_cup_team AS team, yes_price "
                     "FROM markets WHERE world_cup_team IS NOT NULL "
                     "ORDER BY snapshot_ts NULLS LAST")

TEAM_LIST_SQL = (f"WITH {MARKETS_CTE} SELECT DISTINCT world_cup_team AS team FROM markets "
                 "WHERE world_cup_team IS NOT NULL ORDER BY team")

_BOARD_CTE = """
board AS (
    SELECT bookmaker, outcome_name AS team, implied_probability
    FROM quotes
    WHERE sport_key = 'soccer_fifa_world_cup_winner' AND market_type = 'outrights'
      AND snapshot_ts = (SELECT max(snapshot_ts) FROM quotes
                         WHERE sport_key = 'soccer_fifa_world_cup_winner')
)"""

LATEST_BOOKMAKER_BOARD_SQL = f"WITH {QUOTES_CTE},{_BOARD_CTE} SELECT * FROM board"

HEADLINE_METRICS_SQL = f"""WITH {GOLD_CTE},
top_row AS (
    SELECT team, abs_divergence FROM latest_gold WHERE abs_divergence IS NOT NULL
    ORDER BY abs_divergence DESC, team ASC LIMIT 1
),
agg AS (
    SELECT max(snapshot_date) AS latest_date, count(DISTINCT team) AS teams_tracked,
           avg(vig_share) AS mean_vig
    FROM latest_gold
)
SELECT a.latest_date, a.teams_tracked, t.abs_divergence AS largest_divergence,
       t.team AS largest_team, a.mean_vig,
       strftime(a.latest_date, '%d %b %Y') AS latest_label,
       printf('%.1f pts', t.abs_divergence * 100) AS largest_label,
       printf('%.1f pts', a.mean_vig * 100) AS mean_vig_label
FROM agg a LEFT JOIN top_row t ON TRUE"""

SOURCE_COMPARISON_SQL = f"""WITH {GOLD_CTE}
SELECT team, 'DraftKings (vig-normalized)' AS source, draftkings_prob AS probability
FROM latest_gold
UNION ALL
SELECT team, 'Polymarket' AS source, polymarket_prob AS probability FROM latest_gold
ORDER BY probability DESC NULLS LAST, team ASC"""

DIVERGENCE_LEADERBOARD_SQL = f"""WITH {GOLD_CTE}
SELECT team, draftkings_prob, polymarket_prob, divergence FROM latest_gold
ORDER BY abs_divergence DESC NULLS LAST, team ASC"""

_TOP_CTE = """
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY polymarket_prob DESC NULLS LAST, team ASC) AS INTEGER)
               AS rank, team, polymarket_prob
    FROM latest_gold
)"""

TOP_TEAMS_SQL = f"WITH {GOLD_CTE},{_TOP_CTE} SELECT * FROM ranked WHERE rank <= 4"

PRICE_MOVEMENT_SQL = f"""WITH {GOLD_CTE},{_TOP_CTE}
SELECT snapshot_ts, world_cup_team AS team, yes_price FROM markets
WHERE world_cup_team IN (SELECT team FROM ranked WHERE rank <= 4)
ORDER BY snapshot_ts"""

BOOKMAKER_COMPARISON_SQL = f"""WITH {GOLD_CTE},{_TOP_CTE},{_BOARD_CTE}
SELECT bookmaker, team, implied_probability FROM board
WHERE team IN (SELECT team FROM ranked WHERE rank <= 6)"""

TOP_MARKETS_BY_VOLUME_SQL = """
WITH ranked AS (
    SELECT snapshot_ts, id, question, volume_num,
           CAST(row_number() OVER (PARTITION BY snapshot_ts
                                   ORDER BY volume_num DESC NULLS LAST, id ASC) AS INTEGER) AS rank
    FROM market_snapshots WHERE active AND NOT closed
)
SELECT * FROM ranked WHERE rank <= 300"""

LATEST_MARKET_STATE_SQL = f"""
WITH latest AS (
    SELECT m.* FROM market_snapshots m
    JOIN (SELECT id, max(snapshot_ts) AS ts FROM market_snapshots GROUP BY id) t
      ON m.id = t.id AND m.snapshot_ts = t.ts
)
SELECT id, snapshot_ts, question, volume_num, active, closed,
       {PRICE.format(x=JSON_ITEM.format(t='outcome_prices', i=0))} AS yes_price,
       {PRICE.format(x=JSON_ITEM.format(t='outcome_prices', i=1))} AS no_price
FROM latest"""
