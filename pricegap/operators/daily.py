"""Daily means per team (the grain of the gold table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.functions import snapshot_date


def daily_mean(df: DataFrame, by: Sequence[str], means: dict[str, str],
               ts: str = "snapshot_ts") -> DataFrame:
    """Unweighted means of columns per UTC day of ``ts`` and ``by``.

    ``means`` maps output name to input column.  Two snapshots in a day give
    their mean, not the later value; NULLs are ignored and NaN propagates.
    Aggregation is partial on the map side, so a hot key costs nothing extra
    in the shuffle."""
    return (df.groupBy(snapshot_date(F.col(ts)).alias("snapshot_date"), *by)
            .agg(*[F.avg(src).alias(out) for out, src in means.items()]))
