"""Reading the bronze tables of a warehouse.

A warehouse folder holds one Parquet table per feed, named ``<table>.parquet``
(a single file, a folder of part files, or a versioned table by
``snapshot_date``).  A ``Bronze`` reads the same table from several folders and
stacks them, which is how rows appended by the loaders join the history.
A folder the loaders wrote also holds their ``load_log``; rows of responses
whose run later logged a failing response are dropped when it is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegap.schemas import SPLIT_SCHEMAS
from pricegap.sources.storage import LOAD_COLUMN
from pricegap.sources.versioned import VersionedTable

MARKETS = "market_snapshots"
ODDS = "odds_events"
ODDS_ROOTS = "odds_roots"
ODDS_BOOKMAKERS = "odds_bookmakers"
ODDS_BOOK_MARKETS = "odds_book_markets"
ODDS_OUTCOMES = "odds_outcomes"
LANDED = "landed_responses"
DELIVERIES = "feed_deliveries"
REQUEST_PLAN = "request_plan"

SPLIT_TABLES = (ODDS_ROOTS, ODDS_BOOKMAKERS, ODDS_BOOK_MARKETS, ODDS_OUTCOMES)
# Per-response log the loaders keep beside the bronze tables they write.
LOAD_LOG = "load_log"
# Tables that loaders append to, and the feed each comes from.
FEEDS = {MARKETS: "markets", ODDS: "odds"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the full history of one raw table, admitting columns that later
    snapshots added (earlier rows read them as NULL).  A table that loads wrote
    is read at its newest version, whose schema is known without opening files."""
    if not path_exists(spark, path) or is_file(spark, path):
        return spark.read.parquet(path)
    table = VersionedTable(spark, path)
    if table.exists():
        return table.read()
    return spark.read.option("mergeSchema", "true").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder) on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def try_scan(spark: SparkSession, path: str) -> DataFrame | None:
    """``scan_bronze``, or ``None`` when nothing was written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        return scan_bronze(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class Bronze:
    """The bronze tables found in one or more warehouse folders."""

    def __init__(self, spark: SparkSession, roots: str | Iterable[str]):
        self.spark = spark
        self.roots = [roots] if isinstance(roots, str) else list(roots)
        self._scans: dict[str, DataFrame | None] = {}

    def scan(self, root: str, name: str) -> DataFrame | None:
        """One folder's table, scanned once per ``Bronze``: merging the schemas
        of a large history reads every file footer, so it is not repeated."""
        path = table_path(root, name)
        if path not in self._scans:
            self._scans[path] = try_scan(self.spark, path)
        return self._scans[path]

    def retracted(self, root: str) -> DataFrame | None:
        """Ids of responses a folder's loads stored whose run (one feed and
        snapshot text) has since logged a failing response, or ``None`` without a log."""
        key = f"{root}#retracted"
        if key not in self._scans:
            logged = self.scan(root, LOAD_LOG)
            ids = None
            if logged is not None and "run" in logged.columns:
                failed = (logged.where(F.col("action") == F.lit("fail"))
                          .select("source", "run").distinct())
                ids = (logged.where(F.col("loaded"))
                       .join(failed, ["source", "run"], "left_semi").select("response_id"))
            self._scans[key] = ids
        return self._scans[key]

    def root_table(self, root: str, name: str) -> DataFrame | None:
        """One folder's table without rows of unfinished loads and retracted responses."""
        df = self.scan(root, name)
        if df is not None and name in FEEDS and LOAD_COLUMN in df.columns:
            # The log commits a load: rows it doesn't name are of a load that died.
            logged = self.scan(root, LOAD_LOG)
            if logged is None:
                return df.where(F.lit(False))
            done = logged.where(F.col("source") == F.lit(FEEDS[name])).select(LOAD_COLUMN)
            df = df.join(done.distinct(), LOAD_COLUMN, "left_semi").select(*df.columns)
        if df is not None and name in FEEDS and "response_id" in df.columns:
            ids = self.retracted(root)
            if ids is not None:
                df = df.join(ids, "response_id", "left_anti")
        return df

    def table(self, name: str, required: bool = True) -> DataFrame | None:
        frames = [df for df in (self.root_table(r, name) for r in self.roots) if df is not None]
        if not frames:
            if required:
                raise FileNotFoundError(f"no {name} table under {self.roots}")
            return None
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df, allowMissingColumns=True)
        return out

    def with_row_ids(self, name: str) -> DataFrame:
        """The table plus ``_row_id``: a hash of the row's content and, as rows can
        repeat, which of its repetitions it is.  Moving or compacting files keeps the ids."""
        content = F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        repetition = F.row_number().over(Window.partitionBy("_content").orderBy("_content"))
        return (self.table(name).withColumn("_content", content)
                .withColumn("_row_id", F.concat_ws("#", "_content", repetition)).drop("_content"))

    @property
    def markets(self) -> DataFrame:
        return self.table(MARKETS)

    @property
    def odds(self) -> DataFrame:
        return self.table(ODDS)

    def split(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The four tables of the older odds layout, empty where a warehouse never had it."""
        found = [self.table(t, required=False) for t in SPLIT_TABLES]
        return tuple(self.spark.createDataFrame([], SPLIT_SCHEMAS[name]) if df is None else df
                     for name, df in zip(SPLIT_TABLES, found))

    @property
    def landed(self) -> DataFrame:
        return self.table(LANDED)

    @property
    def request_plan(self) -> DataFrame:
        return self.table(REQUEST_PLAN)
