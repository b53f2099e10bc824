"""Data checks: NULL counts and range assertions, one pass per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def probability_out_of_range(p: Column) -> Column:
    """An implied probability that is not strictly between 0 and 1.

    NaN compares greater than 1 in Spark and so fails; NULL does not fail."""
    return (p <= F.lit(0.0)) | (p >= F.lit(1.0))


def market_prices_out_of_range(yes: Column, no: Column, low: float = 0.95,
                               high: float = 1.05) -> Column:
    """Yes outside [0, 1], or Yes + No outside the inclusive band.

    Three-valued: a NULL No price leaves the sum test unknown, so the row
    fails only if Yes itself is out of range."""
    total = yes + no
    return (yes < F.lit(0.0)) | (yes > F.lit(1.0)) | (total < F.lit(low)) | (total > F.lit(high))


def check_counts(df: DataFrame, not_null: Sequence[str],
                 conditions: dict[str, Column] | None = None) -> DataFrame:
    """One aggregate over ``df`` giving a failure count per check.

    Not-null checks are named ``not_null_<column>``; ``conditions`` adds named
    row conditions whose true rows are failures.  Output: ``check, failures``
    in long form, one row per check."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
             for name, cond in (conditions or {}).items()]
    wide = df.agg(*aggs)
    names = [f"not_null_{c}" for c in not_null] + list((conditions or {}).keys())
    return wide.unpivot([], names, "check", "failures")
