"""Bronze access, landed-response parsing and table writers."""

from pricegap.sources.bronze import Bronze, scan_bronze, table_path
from pricegap.sources.landing import (distinct_responses, loadable_responses, normalize_schema,
                                      quota_usage, read_market_snapshots, read_odds_snapshots,
                                      snake_case, triage_responses)
from pricegap.sources.storage import (append_snapshot, overwrite_partitions, publish_table,
                                      publish_view, read_gold)

__all__ = [
    "Bronze", "append_snapshot", "distinct_responses", "loadable_responses", "normalize_schema",
    "overwrite_partitions", "publish_table", "publish_view", "quota_usage", "read_gold",
    "read_market_snapshots", "read_odds_snapshots", "scan_bronze", "snake_case",
    "table_path", "triage_responses",
]
