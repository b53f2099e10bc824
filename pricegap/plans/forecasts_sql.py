"""DuckDB statements of the datasets on spreads, price changes and calibration.

The tests compare each with the Spark dataset of the same name.
"""

from __future__ import annotations

from pricegap.plans.sql_parts import MARKETS_CTE, QUOTES_CTE

EXCHANGE_SPREAD_SQL = f"""WITH {QUOTES_CTE},
usable AS (SELECT * FROM quotes WHERE isfinite(decimal_odds))
SELECT b.snapshot_ts, b.sport_key, b.home_team, b.away_team, b.bookmaker, b.market_type,
       b.outcome_name, max(b.decimal_odds) AS back_odds, min(l.decimal_odds) AS lay_odds,
       1 / max(b.decimal_odds) - 1 / min(l.decimal_odds) AS spread
FROM usable b JOIN usable l
  ON b.snapshot_ts = l.snapshot_ts AND b.sport_key IS NOT DISTINCT FROM l.sport_key
 AND b.home_team IS NOT DISTINCT FROM l.home_team AND b.away_team IS NOT DISTINCT FROM l.away_team
 AND b.bookmaker IS NOT DISTINCT FROM l.bookmaker AND l.market_type = b.market_type || '_lay'
 AND b.outcome_name IS NOT DISTINCT FROM l.outcome_name
WHERE b.market_type IN ('h2h', 'outrights')
GROUP BY ALL"""

_SNAPSHOTS = f"""{MARKETS_CTE},
snapshots AS (
    SELECT id, snapshot_ts, max(yes_price) AS yes_price, max(end_date) AS end_date
    FROM markets GROUP BY 1, 2
)"""

_CHANGE = """yes_price - (
    SELECT arg_min(p.yes_price, (abs(epoch_us(s.snapshot_ts) - epoch_us(p.snapshot_ts) - {h} * 3600000000),
                                 p.snapshot_ts))
    FROM snapshots p
    WHERE p.id = s.id
      AND abs(epoch_us(s.snapshot_ts) - epoch_us(p.snapshot_ts) - {h} * 3600000000) <= 21600000000)"""

PRICE_CHANGES_SQL = f"""WITH {_SNAPSHOTS}
SELECT id, snapshot_ts, yes_price, {_CHANGE.format(h=24)} AS day_change,
       {_CHANGE.format(h=168)} AS week_change
FROM snapshots s"""

MARKET_CALIBRATION_SQL = f"""WITH {_SNAPSHOTS},
final AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC) = 1
)
SELECT f.id, CAST(f.yes_price > 0.5 AS INTEGER) AS outcome, count(s.id) AS forecasts,
       avg((s.yes_price - CAST(f.yes_price > 0.5 AS INTEGER)) ** 2) AS brier
FROM final f LEFT JOIN snapshots s
  ON s.id = f.id AND s.snapshot_ts < f.end_date AND s.snapshot_ts < f.snapshot_ts
WHERE f.end_date <= (SELECT max(snapshot_ts) FROM snapshots)
GROUP BY ALL"""
