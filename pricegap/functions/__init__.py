"""``Column -> Column`` helpers shared by every layer."""

from pricegap.functions.labels import (SOURCE_LABELS, format_count, format_day,
                                       format_percent, format_points,
                                       format_signed_percent, source_label)
from pricegap.functions.pricing import (divergence, implied_probability, is_valid_price,
                                        round_probability, share, vig_share)
from pricegap.functions.text import (BINARY_OUTCOMES, WORLD_CUP_TEAM_PATTERN, extract_team,
                                     header_value, json_array_item, json_string_array,
                                     parse_price, team_key, trim_spaces)
from pricegap.functions.timefmt import parse_snapshot_time, snapshot_date, utc_date

__all__ = [
    "SOURCE_LABELS", "BINARY_OUTCOMES", "WORLD_CUP_TEAM_PATTERN",
    "divergence", "extract_team", "format_count", "format_day", "format_percent",
    "format_points", "format_signed_percent", "header_value", "implied_probability",
    "is_valid_price", "json_array_item", "json_string_array", "parse_price",
    "parse_snapshot_time", "round_probability", "share", "snapshot_date", "source_label",
    "team_key", "trim_spaces", "utc_date", "vig_share",
]
