"""Reusable ``DataFrame -> DataFrame`` building blocks."""

from pricegap.operators.daily import daily_mean
from pricegap.operators.nested import (flatten_odds, join_child_tables, nest_split, nested_sizes,
                                       orphan_counts, split_nested, split_sizes)
from pricegap.operators.quality import (check_counts, market_prices_out_of_range,
                                        probability_out_of_range)
from pricegap.operators.ranking import (latest_per_key, latest_rows, latest_value, top_k,
                                        top_n_per_group)
from pricegap.operators.shares import with_group_share

__all__ = [
    "check_counts", "daily_mean", "flatten_odds", "join_child_tables", "latest_per_key",
    "latest_rows", "latest_value", "market_prices_out_of_range", "nest_split", "nested_sizes", "orphan_counts",
    "probability_out_of_range", "split_nested", "split_sizes", "top_k", "top_n_per_group",
    "with_group_share",
]
