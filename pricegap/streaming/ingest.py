"""Structured Streaming ingestion of landed responses, and incremental gold.

The landing folder is read as a file stream with a declared schema.  Each
micro-batch is handled by ``foreachBatch`` and is idempotent, so a batch that
is replayed after a failure writes exactly what it wrote the first time:

* every distinct response not seen in an earlier batch is recorded in the
  ``_responses`` log with its action and whether its records were loaded;
* records of status-200 responses whose run has no failing response so far
  are appended to the stream's bronze tables; a replay replaces what the batch
  wrote before;
* a failing response that arrives after its run was loaded retracts that
  run: readers drop the rows of retracted responses, which the log names.

The log and the bronze tables are versioned tables by UTC day.  All responses of
a run, repeated deliveries included, fall on one day, so a batch reads only the
log of the days it brings, however long the history has grown.

The stream's bronze tables live in their own folder and are read only
through :class:`StreamBronze`, never mixed with tables of batch loads.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricegap.functions import parse_snapshot_time, snapshot_date, utc_date
from pricegap.plans import gold as gold_plan
from pricegap.plans import silver
from pricegap.plans.load import GOLD_TABLE, market_rows, odds_rows
from pricegap.schemas import LANDED_RESPONSES, MARKET_BRONZE_COLUMNS, ODDS_BRONZE_COLUMNS
from pricegap.sources import overwrite_partitions, publish_table
from pricegap.sources.bronze import MARKETS, ODDS, Bronze, is_file, table_path
from pricegap.sources.landing import action_of, distinct_responses
from pricegap.sources.versioned import VersionedTable

log = logging.getLogger("pricegap")

RESPONSES = "_responses"
BATCH = "_batch"


# --- reading the landing folder -------------------------------------------------------------

def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed responses as a stream of Parquet files with a declared schema.

    ``path`` is a folder of landed files or a single file; a single file is
    read through its folder with a name filter, as file streams need a
    folder.  ``max_files`` bounds the files per micro-batch."""
    reader = spark.readStream.schema(LANDED_RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


# --- the stream's bronze -------------------------------------------------------------------

def stream_root(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/stream"


def stream_table(spark: SparkSession, warehouse: str, name: str) -> VersionedTable:
    return VersionedTable(spark, table_path(stream_root(warehouse), name))


def response_log(spark: SparkSession, warehouse: str,
                 days: Iterable[dt.date | None] | None = None) -> DataFrame | None:
    """Every response the stream has seen, or those of runs on some UTC days: id, run, status, action, loaded."""
    return stream_table(spark, warehouse, RESPONSES).read(days)


def failed_runs(responses: DataFrame) -> DataFrame:
    """Runs (``source``, ``snapshot_ts`` text) holding a failing response."""
    return (responses.where(F.col("action") == F.lit("fail"))
            .select("source", "snapshot_ts").distinct())


def retracted_responses(responses: DataFrame) -> DataFrame:
    """Loaded responses whose run has since received a failing response."""
    return (responses.where(F.col("loaded"))
            .join(failed_runs(responses), ["source", "snapshot_ts"], "left_semi")
            .select("response_id", "source", "snapshot_ts"))


class StreamBronze(Bronze):
    """Bronze history in ``roots`` plus the rows a landing stream appended.

    Stream rows of retracted responses are dropped.  ``dates`` restricts
    every table that carries a snapshot time to those UTC days (split-layout
    child tables are reached through their roots)."""

    def __init__(self, spark: SparkSession, roots: str | Iterable[str], warehouse: str,
                 dates: Sequence[dt.date] | None = None):
        super().__init__(spark, roots)
        self.warehouse = warehouse
        self.dates = list(dates) if dates is not None else None
        self._retracted = None

    def retracted_ids(self) -> DataFrame | None:
        if self._retracted is None:
            log_df = response_log(self.spark, self.warehouse, self.dates)
            if log_df is None:
                self._retracted = False
            else:
                ids = retracted_responses(log_df).select("response_id")
                self._retracted = ids
        return self._retracted if self._retracted is not False else None

    def _date_filter(self, df: DataFrame) -> DataFrame:
        if self.dates is None or "snapshot_ts" not in df.columns:
            return df
        utc = dt.timezone.utc
        lo = dt.datetime.combine(min(self.dates), dt.time(), utc)
        hi = dt.datetime.combine(max(self.dates) + dt.timedelta(days=1), dt.time(), utc)
        wanted = [F.lit(d) for d in self.dates]
        if "snapshot_date" in df.columns:
            # Bronze appended by the loaders is partitioned by day: prune folders.
            df = df.where(F.col("snapshot_date").isin(*wanted))
        # The instant range lets Parquet skip row groups; the day test is exact.
        return df.where((F.col("snapshot_ts") >= F.lit(lo)) & (F.col("snapshot_ts") < F.lit(hi))
                        & utc_date(F.col("snapshot_ts")).isin(*wanted))

    def table(self, name: str, required: bool = True) -> DataFrame | None:
        frames = [self._date_filter(df) for df in
                  (self.root_table(r, name) for r in self.roots) if df is not None]
        streamed = stream_table(self.spark, self.warehouse, name).read(self.dates)
        if streamed is not None:
            ids = self.retracted_ids()
            if ids is not None:
                streamed = streamed.join(ids, "response_id", "left_anti")
            frames.append(streamed)
        if not frames:
            if required:
                raise FileNotFoundError(f"no {name} table under {self.roots}")
            return None
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df, allowMissingColumns=True)
        return out


# --- one micro-batch -----------------------------------------------------------------------

def ingest_batch(batch: DataFrame, batch_id: int, warehouse: str) -> list[dt.date]:
    """Load one micro-batch of landed responses; returns the UTC days whose
    bronze rows it changed (appended or retracted)."""
    spark, tag = batch.sparkSession, f"batch-{batch_id}"
    run_day = snapshot_date(parse_snapshot_time(F.col("snapshot_ts")))
    new = distinct_responses(batch).withColumn("snapshot_date", run_day).persist()
    try:
        run_days = [r[0] for r in new.select("snapshot_date").distinct().collect()]
        earlier = response_log(spark, warehouse, run_days)
        if earlier is not None:
            earlier = earlier.where(F.col(BATCH) != F.lit(int(batch_id)))
            fresh = new.join(earlier.select("response_id"), "response_id", "left_anti")
        else:
            fresh = new
        meta = fresh.select("response_id", "source", "snapshot_ts", "status",
                            action_of(F.col("source"), F.col("status")).alias("action"), "snapshot_date")
        known = meta if earlier is None else meta.unionByName(earlier.select(*meta.columns))
        failed = failed_runs(known).withColumn("_failed", F.lit(True))
        logged = (meta.join(failed, ["source", "snapshot_ts"], "left")
                  .withColumn("loaded", (F.col("status") == F.lit(200))
                              & F.col("_failed").isNull())
                  .drop("_failed").withColumn(BATCH, F.lit(int(batch_id))))
        stream_table(spark, warehouse, RESPONSES).append(logged, tag)

        this = response_log(spark, warehouse, run_days).where(F.col(BATCH) == F.lit(int(batch_id)))
        loadable = new.drop("snapshot_date").join(this.where(F.col("loaded")).select("response_id"), "response_id",
                                                  "left_semi")
        days = set()
        for name, rows in ((MARKETS, market_rows(loadable)), (ODDS, odds_rows(loadable))):
            table = stream_table(spark, warehouse, name)
            table.append(rows.withColumns({"snapshot_date": snapshot_date(F.col("snapshot_ts")),
                                           "_dlt_load_id": F.lit(str(int(time.time())))}), tag)
            days |= {part.date for part in table.contents()[1] if part.tag == tag}

        # Runs that this batch failed after earlier batches had loaded them change their days too.
        if earlier is not None:
            newly_failed = failed_runs(this).join(failed_runs(earlier),
                                                  ["source", "snapshot_ts"], "left_anti")
            undone = (earlier.where(F.col("loaded"))
                      .join(newly_failed, ["source", "snapshot_ts"], "left_semi"))
            days |= {r[0] for r in undone.select("snapshot_date").distinct().collect()}
        days.discard(None)
        log.info("landing batch %d: days changed %s", batch_id, sorted(days))
        return sorted(days)
    finally:
        new.unpersist()


def run_landing_stream(spark: SparkSession, landing: str, checkpoint: str,
                       handle: Callable[[DataFrame, int], None],
                       max_files: int | None = None) -> None:
    """Process every landed file available now, then stop.

    The checkpoint records which files each batch took, so a restart
    resumes after the last committed batch."""
    query: StreamingQuery = (landing_stream(spark, landing, max_files).writeStream
                             .foreachBatch(handle)
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True)
                             .start())
    query.awaitTermination()


def ingest_landing(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Stream landed responses of both feeds into the warehouse's bronze."""
    run_landing_stream(spark, landing, checkpoint,
                       lambda df, i: ingest_batch(df, i, warehouse), max_files)


def streamed_bronze(spark: SparkSession, warehouse: str) -> StreamBronze:
    """Only the rows the landing stream appended (retractions applied)."""
    return StreamBronze(spark, [], warehouse)


def streamed_markets(spark: SparkSession, warehouse: str) -> DataFrame:
    return streamed_bronze(spark, warehouse).markets.select(*MARKET_BRONZE_COLUMNS)


def streamed_odds(spark: SparkSession, warehouse: str) -> DataFrame:
    return streamed_bronze(spark, warehouse).odds.select(*ODDS_BRONZE_COLUMNS)


def streamed_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per feed and run instant, the bronze rows the stream appended."""
    b = streamed_bronze(spark, warehouse)
    frames = [df.select(F.lit(src).alias("source"), "snapshot_ts")
              for src, df in (("markets", b.table(MARKETS, False)), ("odds", b.table(ODDS, False)))
              if df is not None]
    if not frames:
        return spark.createDataFrame([], "source string, snapshot_ts timestamp, records bigint")
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return rows.groupBy("source", "snapshot_ts").agg(F.count(F.lit(1)).alias("records"))


# --- incremental gold ----------------------------------------------------------------------

def gold_path(warehouse: str) -> str:
    return table_path(warehouse, GOLD_TABLE)


def build_gold(bronze: Bronze) -> DataFrame:
    return gold_plan.daily_divergence(
        silver.silver_odds_all_history(bronze.odds, *bronze.split()),
        silver.silver_markets(bronze.markets))


def refresh_dates(spark: SparkSession, history: Sequence[str], warehouse: str,
                  days: Sequence[dt.date]) -> None:
    """Recompute gold for ``days`` from all their bronze rows and replace
    exactly those days in one step; a day left with no rows is emptied."""
    if days:
        overwrite_partitions(build_gold(StreamBronze(spark, history, warehouse, days)), gold_path(warehouse), days)


def refresh_gold_incremental(spark: SparkSession, history: Sequence[str], landing: str,
                             warehouse: str, checkpoint: str,
                             max_files: int | None = None) -> None:
    """Keep the warehouse's gold equal to a full rebuild while landed
    responses stream in.

    Gold is built once in full from ``history`` if the warehouse has none;
    after that each micro-batch appends its rows to bronze and recomputes
    only the UTC days it touched, however late the rows are."""
    path = gold_path(warehouse)
    if not VersionedTable(spark, path).exists():
        publish_table(build_gold(StreamBronze(spark, history, warehouse)), path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_dates(spark, history, warehouse, ingest_batch(batch, batch_id, warehouse))

    run_landing_stream(spark, landing, checkpoint, handle, max_files)
