"""Display labels used by the dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the two probability columns of the gold table.
SOURCE_LABELS = {
    "draftkings_prob": "DraftKings (vig-normalized)",
    "polymarket_prob": "Polymarket",
}


def source_label(source: Column) -> Column:
    """Display name of a gold probability column; NULL for anything else."""
    pairs = []
    for key, label in SOURCE_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), source)


def _fixed(x: Column, decimals: int) -> Column:
    # format_number rounds the exact binary value half to even, as Python's
    # format() does; a pattern of its own leaves out the grouping commas.
    return F.call_function("format_number", x, F.lit("0." + "0" * decimals))


def format_points(x: Column, decimals: int = 1) -> Column:
    """A probability as percentage points: ``0.041 -> '4.1 pts'``."""
    return F.concat(_fixed(x * F.lit(100.0), decimals), F.lit(" pts"))


def format_percent(x: Column, decimals: int = 1) -> Column:
    """A probability as a percentage: ``0.123 -> '12.3%'``."""
    return F.concat(_fixed(x * F.lit(100.0), decimals), F.lit("%"))


def format_signed_percent(x: Column, decimals: int = 2) -> Column:
    """A difference as a signed percentage: ``0.0123 -> '+1.23%'``."""
    pct = x * F.lit(100.0)
    return F.concat(F.when(pct >= 0, F.lit("+")).otherwise(F.lit("")), _fixed(pct, decimals),
                    F.lit("%"))


def format_day(d: Column) -> Column:
    """A date as ``05 Jul 2026``."""
    return F.date_format(d, "dd MMM yyyy")


def format_count(n: Column) -> Column:
    """A row count as ``1,234 rows``."""
    return F.concat(F.format_number(n, 0), F.lit(" rows"))
