"""Shares of a group total (vig removal and its variants)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegap.functions import share


def with_group_share(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Add ``name = value / sum(value)`` over rows with equal ``by`` columns.

    NULL group keys form their own group.  The total is NULL-safe: a zero sum
    gives NULL, a NaN member makes the whole group NaN.

    One window over the keys reads the input once.  A group is what one source
    quotes at one moment, so it stays small however long the history grows."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.select(*df.columns, share(F.col(value), total).alias(name))
