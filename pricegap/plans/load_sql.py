"""DuckDB statements of landed-response triage, quota and loading.

Each statement runs over the bronze tables registered as views under their own
names and states what the Spark dataset of the same name returns; the tests
compare the two.  Spark code never uses them.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import UTC_DATE

_DISTINCT_RESPONSES = "(SELECT DISTINCT ON (response_id) * FROM landed_responses)"

TRIAGE_RESPONSES_SQL = f"""
SELECT response_id, source, status,
       CASE WHEN source = 'odds' AND status IN (404, 422) THEN 'skip'
            WHEN status >= 400 THEN 'fail' ELSE 'load' END AS action,
       CASE WHEN source = 'odds' AND status IN (404, 422) THEN left(body, 120) END AS reason
FROM {_DISTINCT_RESPONSES}"""

_HEADER = ("coalesce(list_filter(map_entries(headers), lambda e: lower(e.key) = '{h}')[1].value, "
           "'?')")

QUOTA_USAGE_SQL = f"""
SELECT response_id, CAST(snapshot_ts AS TIMESTAMPTZ) AS snapshot_ts, sport_key,
       {_HEADER.format(h='x-requests-used')} AS credits_used,
       {_HEADER.format(h='x-requests-remaining')} AS credits_remaining
FROM {_DISTINCT_RESPONSES}
WHERE source = 'odds' AND status < 400"""

_LOADABLE_CTE = f"""
responses AS {_DISTINCT_RESPONSES},
failed_runs AS (
    SELECT DISTINCT source, snapshot_ts FROM responses
    WHERE status >= 400 AND NOT (source = 'odds' AND status IN (404, 422))
),
loadable AS (
    SELECT r.* FROM responses r
    WHERE r.status = 200
      AND NOT EXISTS (SELECT 1 FROM failed_runs f
                      WHERE f.source = r.source AND f.snapshot_ts = r.snapshot_ts)
)"""

_MARKET_RECORDS_CTE = f"""{_LOADABLE_CTE},
market_pages AS (
    SELECT CAST(snapshot_ts AS TIMESTAMPTZ) AS snapshot_ts,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS body
    FROM loadable WHERE source = 'markets'
),
market_records AS (
    SELECT p.snapshot_ts, rec FROM market_pages p, unnest(CAST(p.body AS JSON[])) AS t(rec)
),
loaded_markets AS (
    SELECT rec ->> 'id' AS id, snapshot_ts, rec ->> 'question' AS question,
           rec ->> 'slug' AS slug, rec ->> 'eventSlug' AS event_slug,
           TRY_CAST(rec ->> 'endDate' AS TIMESTAMPTZ) AS end_date,
           TRY_CAST(rec ->> 'volumeNum' AS DOUBLE) AS volume_num,
           TRY_CAST(rec ->> 'liquidityNum' AS DOUBLE) AS liquidity_num,
           TRY_CAST(rec ->> 'active' AS BOOLEAN) AS active,
           TRY_CAST(rec ->> 'closed' AS BOOLEAN) AS closed,
           rec ->> 'outcomes' AS outcomes, rec ->> 'outcomePrices' AS outcome_prices,
           TRY_CAST(rec ->> 'oneDayPriceChange' AS DOUBLE) AS one_day_price_change
    FROM market_records
)"""

LOAD_MARKET_RESPONSES_SQL = f"WITH {_MARKET_RECORDS_CTE} SELECT * FROM loaded_markets"

_ODDS_RECORDS_CTE = f"""{_LOADABLE_CTE},
odds_pages AS (
    SELECT CAST(snapshot_ts AS TIMESTAMPTZ) AS snapshot_ts, sport_key, market,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS body
    FROM loadable WHERE source = 'odds'
),
loaded_odds AS (
    SELECT p.snapshot_ts, p.sport_key AS sport_key_requested, p.market AS market_requested,
           ev ->> 'id' AS id
    FROM odds_pages p, unnest(CAST(p.body AS JSON[])) AS t(ev)
)"""

LOAD_ODDS_RESPONSE_KEYS_SQL = f"""WITH {_ODDS_RECORDS_CTE}
SELECT id, snapshot_ts, sport_key_requested, market_requested FROM loaded_odds"""

REFRESH_TOUCHED_DATES_SQL = f"""WITH {_MARKET_RECORDS_CTE},
odds_pages AS (
    SELECT CAST(snapshot_ts AS TIMESTAMPTZ) AS snapshot_ts,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS body
    FROM loadable WHERE source = 'odds'
),
odds_rows AS (SELECT p.snapshot_ts FROM odds_pages p, unnest(CAST(p.body AS JSON[])) AS t(ev))
SELECT 'markets' AS source, {UTC_DATE.format(ts='snapshot_ts')} AS snapshot_date,
       count(*) AS records FROM loaded_markets GROUP BY 1, 2
UNION ALL
SELECT 'odds', {UTC_DATE.format(ts='snapshot_ts')}, count(*) FROM odds_rows GROUP BY 1, 2"""

INGEST_LANDING_STREAM_SQL = f"""WITH {_MARKET_RECORDS_CTE},
odds_pages AS (
    SELECT CAST(snapshot_ts AS TIMESTAMPTZ) AS snapshot_ts,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS body
    FROM loadable WHERE source = 'odds'
),
odds_rows AS (SELECT p.snapshot_ts FROM odds_pages p, unnest(CAST(p.body AS JSON[])) AS t(ev))
SELECT 'markets' AS source, snapshot_ts, count(*) AS records FROM loaded_markets GROUP BY 1, 2
UNION ALL
SELECT 'odds', snapshot_ts, count(*) FROM odds_rows GROUP BY 1, 2"""
