"""Writing bronze and gold tables, and publishing views."""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.functions import snapshot_date
from pricegap.schemas import GOLD
from pricegap.sources.versioned import VersionedTable

log = logging.getLogger("pricegap")


# Column naming the load that wrote each bronze row.
LOAD_COLUMN = "_load"


def new_load_id() -> str:
    """Unix seconds as text, with random digits after the point: two loads
    never share an id, even when they start in the same second."""
    return f"{int(time.time())}.{uuid.uuid4().int % 10**12:012d}"


def append_snapshot(df: DataFrame, path: str, load_id: str | None = None) -> int:
    """Add one load's rows to a bronze table, a versioned table by UTC ``snapshot_date``.

    Every load is tagged with a load id (``new_load_id`` unless given).  Writing the
    same load again (a retried refresh) replaces its rows instead of adding them a
    second time.  Returns the number of rows written, observed during the write."""
    load_id = load_id or new_load_id()
    out = df.withColumns({"snapshot_date": snapshot_date(F.col("snapshot_ts")),
                          "_dlt_load_id": F.lit(load_id), LOAD_COLUMN: F.lit(f"load-{load_id}")})
    rows = VersionedTable(df.sparkSession, path).append(out, f"load-{load_id}")
    log.info("appended %d rows to %s (load %s)", rows, path, load_id)
    return rows


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it; register again after an
    append so readers see the new files."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str) -> None:
    """Replace a table in full, in one step: readers see the old rows or the new ones.

    Days can then be replaced one at a time, so a full rebuild and later
    incremental refreshes share one table.  Each day is written as one file."""
    VersionedTable(df.sparkSession, path).replace(df.repartition("snapshot_date"))


def overwrite_partitions(df: DataFrame, path: str, days: Collection[dt.date] = ()) -> None:
    """Replace, in one step, the days present in ``df`` and those named, which may have no rows left."""
    VersionedTable(df.sparkSession, path).replace(df.repartition("snapshot_date"), days)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a gold table, with its declared columns; empty before the first."""
    rows = VersionedTable(spark, path).read()
    return spark.createDataFrame([], GOLD) if rows is None else rows.select(*GOLD.fieldNames())
