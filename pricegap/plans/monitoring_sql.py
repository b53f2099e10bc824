"""DuckDB statements of the feed-monitoring datasets.

Each statement runs over the bronze tables registered as views under their own
names and states what the Spark dataset of the same name returns; the tests
compare the two.  Spark code never uses them.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import MARKETS_CTE, UTC_DATE

FEED_HEALTH_SQL = """
SELECT 'polymarket_markets' AS source, count(*) AS rows, max(snapshot_ts) AS latest_snapshot
FROM market_snapshots
UNION ALL
SELECT 'bookmaker_odds', count(*), max(snapshot_ts)
FROM (SELECT snapshot_ts FROM odds_events UNION ALL SELECT snapshot_ts FROM odds_roots)"""

SNAPSHOT_SIZES_SQL = f"""WITH {MARKETS_CTE},
per_ts AS (
    SELECT snapshot_ts, count(*) AS rows,
           count(*) FILTER (WHERE active AND NOT closed) AS open_rows
    FROM market_snapshots GROUP BY 1
),
silver AS (
    SELECT snapshot_ts, count(*) AS silver_rows,
           count(*) FILTER (WHERE world_cup_team IS NOT NULL) AS team_rows
    FROM markets GROUP BY 1
)
SELECT p.snapshot_ts, p.rows, p.open_rows, coalesce(s.silver_rows, 0) AS silver_rows,
       coalesce(s.team_rows, 0) AS team_rows, p.open_rows > 300 AS over_cap
FROM per_ts p LEFT JOIN silver s ON p.snapshot_ts = s.snapshot_ts"""

ODDS_SNAPSHOT_SIZES_SQL = """
WITH nested_events AS (
    SELECT snapshot_ts, sport_key_requested, 1 AS events,
           coalesce(len(bookmakers), 0) AS books,
           coalesce((SELECT sum(coalesce(len(mk.outcomes), 0))
                     FROM unnest(bookmakers) AS t1(bk), unnest(bk.markets) AS t2(mk)), 0) AS quotes,
           coalesce((SELECT count(*)
                     FROM unnest(bookmakers) AS t1(bk), unnest(bk.markets) AS t2(mk),
                          unnest(mk.outcomes) AS t3(oc)
                     WHERE oc.price > 1.0), 0) AS valid_quotes
    FROM odds_events
),
split_books AS (
    SELECT b._dlt_id, r.snapshot_ts, r.sport_key_requested
    FROM odds_bookmakers b JOIN odds_roots r ON b._dlt_parent_id = r._dlt_id
),
split_outcomes AS (
    SELECT sb.snapshot_ts, sb.sport_key_requested, o.price
    FROM odds_outcomes o
    JOIN odds_book_markets m ON o._dlt_parent_id = m._dlt_id
    JOIN split_books sb ON m._dlt_parent_id = sb._dlt_id
),
split_events AS (
    SELECT snapshot_ts, sport_key_requested, 1 AS events, 0 AS books, 0 AS quotes,
           0 AS valid_quotes FROM odds_roots
    UNION ALL
    SELECT snapshot_ts, sport_key_requested, 0, 1, 0, 0 FROM split_books
    UNION ALL
    SELECT snapshot_ts, sport_key_requested, 0, 0, 1, CASE WHEN price > 1.0 THEN 1 ELSE 0 END
    FROM split_outcomes
),
all_events AS (SELECT * FROM nested_events UNION ALL SELECT * FROM split_events)
SELECT snapshot_ts, sport_key_requested, sum(events) AS events, sum(books) AS books,
       sum(quotes) AS quotes, sum(valid_quotes) AS valid_quotes
FROM all_events GROUP BY 1, 2"""

DAILY_MARKET_PRICES_SQL = f"""WITH {MARKETS_CTE}
SELECT {UTC_DATE.format(ts='snapshot_ts')} AS snapshot_date, id, count(*) AS snapshots,
       avg(yes_price) AS mean_yes, min(yes_price) AS min_yes, max(yes_price) AS max_yes
FROM markets GROUP BY 1, 2"""

SPLIT_LAYOUT_ORPHANS_SQL = """
WITH reach_books AS (
    SELECT b._dlt_id FROM odds_bookmakers b WHERE b._dlt_parent_id IN (SELECT _dlt_id FROM odds_roots)
),
reach_markets AS (
    SELECT m._dlt_id FROM odds_book_markets m
    WHERE m._dlt_parent_id IN (SELECT _dlt_id FROM reach_books)
)
SELECT 'odds_bookmakers' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE _dlt_parent_id IS NULL
                        OR _dlt_parent_id NOT IN (SELECT _dlt_id FROM odds_roots)) AS orphans,
       count(*) FILTER (WHERE _dlt_parent_id IS NULL
                        OR _dlt_parent_id NOT IN (SELECT _dlt_id FROM odds_roots)) AS lost
FROM odds_bookmakers
UNION ALL
SELECT 'odds_book_markets', count(*),
       count(*) FILTER (WHERE _dlt_parent_id IS NULL
                        OR _dlt_parent_id NOT IN (SELECT _dlt_id FROM odds_bookmakers)),
       count(*) FILTER (WHERE _dlt_parent_id IS NULL
                        OR _dlt_parent_id NOT IN (SELECT _dlt_id FROM reach_books))
FROM odds_book_markets
UNION ALL
SELECT 'odds_outcomes', count(*),
       count(*) FILTER (WHERE _dlt_parent_id IS NULL
                        OR _dlt_parent_id NOT IN (SELECT _dlt_id FROM odds_book_markets)),
       count(*) FILTER (WHERE _dlt_parent_id IS NULL
                        OR _dlt_parent_id NOT IN (SELECT _dlt_id FROM reach_markets))
FROM odds_outcomes"""

SELECT_REQUESTED_MARKETS_SQL = """
SELECT e.* FROM odds_events e
WHERE EXISTS (SELECT 1 FROM request_plan p
              WHERE p.sport_key = e.sport_key_requested AND p.market = e.market_requested)"""
