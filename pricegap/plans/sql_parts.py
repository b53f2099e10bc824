"""Building blocks (expressions and CTE bodies) shared by the DuckDB
statements of the datasets.

Conventions: ``timezone('UTC', ts)`` gives the UTC wall clock of an instant,
so casting it to DATE yields the UTC day; JSON text that ``json_valid``
rejects is read as NULL; ``İ`` is expanded to ``i`` + combining dot before
``lower`` so that lower-casing follows the full Unicode mapping.
"""

from __future__ import annotations

# Decimal odds to implied probability, NULL for NULL or zero odds.
IMPLIED = "CASE WHEN {p} = 0 THEN NULL ELSE 1.0 / {p} END"

# Matching key of a team name: edge Unicode spaces removed, full lower-case.
TEAM_KEY = ("lower(replace(regexp_replace({t}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g'), "
             "'İ', 'i̇'))")

UTC_DATE = "CAST(timezone('UTC', {ts}) AS DATE)"

PLAIN_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

PRICE = ("CASE WHEN regexp_full_match({x}, " + PLAIN_NUMBER + ") "
          "THEN TRY_CAST({x} AS DOUBLE) END")

JSON_ITEM = "json_extract_string(CASE WHEN json_valid({t}) THEN {t} END, '$[{i}]')"

NESTED_QUOTES_CTE = f"""
nested_quotes AS (
    SELECT e.snapshot_ts, e.sport_key_requested AS sport_key, e.home_team, e.away_team,
           bk.key AS bookmaker, mk.key AS market_type, oc.name AS outcome_name,
           oc.price AS decimal_odds,
           {IMPLIED.format(p='oc.price')} AS implied_probability
    FROM odds_events e, unnest(e.bookmakers) AS t1(bk), unnest(bk.markets) AS t2(mk),
         unnest(mk.outcomes) AS t3(oc)
)"""

SPLIT_QUOTES_CTE = f"""
split_quotes AS (
    SELECT r.snapshot_ts, r.sport_key_requested AS sport_key, r.home_team, r.away_team,
           b.key AS bookmaker, m.key AS market_type, o.name AS outcome_name,
           o.price AS decimal_odds,
           {IMPLIED.format(p='o.price')} AS implied_probability
    FROM odds_outcomes o
    JOIN odds_book_markets m ON o._dlt_parent_id = m._dlt_id
    JOIN odds_bookmakers b ON m._dlt_parent_id = b._dlt_id
    JOIN odds_roots r ON b._dlt_parent_id = r._dlt_id
)"""

QUOTES_CTE = f"""{NESTED_QUOTES_CTE},{SPLIT_QUOTES_CTE},
quotes AS (
    SELECT * FROM split_quotes WHERE decimal_odds > 1.0
    UNION ALL
    SELECT * FROM nested_quotes WHERE decimal_odds > 1.0
)"""

MARKETS_CTE = f"""
open_binary AS (
    SELECT *,
           {JSON_ITEM.format(t='outcome_prices', i=0)} AS yes_text,
           {JSON_ITEM.format(t='outcome_prices', i=1)} AS no_text
    FROM market_snapshots
    WHERE active AND NOT closed AND outcomes = '["Yes", "No"]'
),
parsed AS (
    SELECT *,
           {PRICE.format(x='yes_text')} AS yes_price,
           {PRICE.format(x='no_text')} AS no_price,
           {JSON_ITEM.format(t='outcomes', i=0)} AS outcome_yes_label,
           nullif(regexp_extract(question, 'Will (.+) win the 2026 FIFA World Cup', 1), '')
               AS world_cup_team
    FROM open_binary
),
markets AS (
    SELECT snapshot_ts, question, slug, end_date, volume_num, outcome_yes_label,
           yes_price, no_price, world_cup_team, id
    FROM parsed WHERE yes_price IS NOT NULL
)"""

FAIR_CTE = """
book AS (
    SELECT snapshot_ts, outcome_name AS team, implied_probability AS raw_prob,
           sum(implied_probability) OVER (PARTITION BY snapshot_ts) AS total
    FROM quotes
    WHERE sport_key = 'soccer_fifa_world_cup_winner' AND bookmaker = 'draftkings'
      AND market_type = 'outrights'
),
fair AS (
    SELECT snapshot_ts, team, raw_prob,
           CASE WHEN total = 0 THEN NULL ELSE raw_prob / total END AS fair_prob
    FROM book
)"""

BOOK_DAILY_CTE = f"""
book_daily AS (
    SELECT {UTC_DATE.format(ts='snapshot_ts')} AS snapshot_date, team,
           avg(fair_prob) AS book_prob, avg(raw_prob) AS raw_prob
    FROM fair GROUP BY 1, 2
)"""

MARKET_DAILY_CTE = f"""
market_daily AS (
    SELECT {UTC_DATE.format(ts='snapshot_ts')} AS snapshot_date, world_cup_team AS team,
           avg(yes_price) AS market_prob
    FROM markets WHERE world_cup_team IS NOT NULL GROUP BY 1, 2
)"""

GOLD_CTE = f"""{QUOTES_CTE},{MARKETS_CTE},{FAIR_CTE},{BOOK_DAILY_CTE},{MARKET_DAILY_CTE},
gold AS (
    SELECT b.snapshot_date, b.team,
           round(b.book_prob, 4) AS draftkings_prob,
           round(p.market_prob, 4) AS polymarket_prob,
           round(b.book_prob - p.market_prob, 4) AS divergence,
           round(abs(b.book_prob - p.market_prob), 4) AS abs_divergence,
           round(b.raw_prob - b.book_prob, 4) AS vig_share
    FROM book_daily b JOIN market_daily p
      ON b.snapshot_date = p.snapshot_date
     AND {TEAM_KEY.format(t='b.team')} = {TEAM_KEY.format(t='p.team')}
),
latest_gold AS (
    SELECT * FROM gold WHERE snapshot_date = (SELECT max(snapshot_date) FROM gold)
)"""

QUOTE_COLS = ("snapshot_ts, sport_key, home_team, away_team, bookmaker, market_type, "
               "outcome_name, decimal_odds, implied_probability")
MARKET_COLS = ("snapshot_ts, question, slug, end_date, volume_num, outcome_yes_label, "
                "yes_price, no_price, world_cup_team")
GOLD_COLS = ("snapshot_date, team, draftkings_prob, polymarket_prob, divergence, "
              "abs_divergence, vig_share")
