"""Newest rows, per-group top-n and global top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_value(df: DataFrame, column: str) -> Column | None:
    """The greatest value of ``column`` as a literal, or ``None`` if there is none.

    One global aggregate brings back a single value.  Instants travel as
    epoch microseconds, so no time zone is involved, and the literal is
    folded into a constant that Parquet scans can filter on."""
    if isinstance(df.schema[column].dataType, T.TimestampType):
        micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
        return None if micros is None else F.timestamp_micros(F.lit(micros))
    value = df.agg(F.max(column)).first()[0]
    return None if value is None else F.lit(value)


def latest_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its greatest value over the whole frame.

    The greatest value is found first and then applied as an equality
    filter on a constant, which reaches the scan: row groups (and date
    partitions) that cannot hold it are skipped, and nothing is joined or
    shuffled.  Every matching row is kept, repeats included."""
    latest = latest_value(df, column)
    if latest is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == latest)


def latest_per_key(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """For each key, the rows at that key's greatest ``column``.

    Computed as an aggregate joined back (semi join), so a key holding many
    rows is reduced map-side instead of being gathered into one task."""
    tops = df.groupBy(*key).agg(F.max(column).alias(column))
    return df.join(tops, [*key, column], "left_semi")


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """Number rows within each group by ``order`` and keep the first ``n``.

    Spark plans a per-partition group limit before the shuffle, so at most
    ``n`` rows per group and task cross the network."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    The limit runs first (a partial top-k in every task), so the numbering
    window only ever sees ``k`` rows."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
