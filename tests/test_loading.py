"""Loading landed responses: batch loaders, the landing stream and the
incremental gold refresh, each checked against an independent statement of
its result (DuckDB SQL, or the batch path over the same input)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pricegap import jobs
from pricegap.plans import quality
from pricegap.plans.load_sql import LOAD_ODDS_RESPONSE_KEYS_SQL
from pricegap.plans.quality_sql import QUALITY_REPORT_SQL
from pricegap.schemas import LANDED_RESPONSES
from pricegap.sources import append_snapshot, read_gold, scan_bronze
from pricegap.sources.bronze import SPLIT_TABLES
from pricegap.streaming import ingest
from tests.builders import UTC, market, market_frame, odds_event, odds_frame, question
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck


def _landed(spark, root):
    return spark.read.parquet(f"{root}/landed_responses.parquet")


def _split_landing(spark, root, parts, seed):
    """Copy the landed responses into ``parts`` files of a new folder, rows
    dealt at random, so a stream sees them in another order and batching."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = _landed(spark, root).withColumn("_part", F.floor(F.rand(seed) * parts))
    for i in range(parts):
        (df.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))
    return folder


def test_load_odds_matches_sql(spark, sf001):
    got = jobs.load_odds_responses(spark, sf001)
    expected = duck(sf001).execute(LOAD_ODDS_RESPONSE_KEYS_SQL).fetchall()
    assert_same_rows(spark_rows(got.select("id", "snapshot_ts", "sport_key_requested",
                                           "market_requested")), expected)
    # Nested lists keep their order and their empty members.
    books = duck(sf001).execute("""
        WITH r AS (SELECT DISTINCT ON (response_id) * FROM landed_responses),
        bad AS (SELECT DISTINCT snapshot_ts FROM r WHERE source = 'odds' AND status >= 400
                AND status NOT IN (404, 422)),
        pages AS (SELECT CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                              THEN CAST(body AS JSON) END AS body
                  FROM r WHERE source = 'odds' AND status = 200
                    AND snapshot_ts NOT IN (SELECT snapshot_ts FROM bad))
        SELECT ev ->> 'id', json_array_length(ev -> 'bookmakers')
        FROM pages, unnest(CAST(body AS JSON[])) AS t(ev)""").fetchall()
    assert_same_rows(spark_rows(got.select("id", F.size("bookmakers").cast("bigint"))), books)


def test_refresh_warehouse_builds_gold_when_silver_passes(spark, sf0001):
    report = jobs.refresh_warehouse(spark, sf0001)
    rows = report.collect()
    silver_failed = any(r["failures"] for r in rows if r["model"] != quality.GOLD)
    gold_rows = [r for r in rows if r["model"] == quality.GOLD]
    assert len(gold_rows) == 4
    if not silver_failed:
        assert all(r["passed"] is not None for r in gold_rows)


def test_report_layout_matches_quality_report(spark, sf001):
    cols = [tuple(r[:2]) for r in duck(sf001).execute(QUALITY_REPORT_SQL).fetchall()]
    got = [tuple(r[:2]) for r in jobs.refresh_warehouse(spark, sf001).collect()]
    assert sorted(got) == sorted(cols)


def test_query_layers_counts(spark, sf0001):
    got = {r["snapshot_date"]: r for r in jobs.query_layers(spark, sf0001).collect()}
    bronze = (spark.read.parquet(f"{sf0001}/market_snapshots.parquet")
              .groupBy(F.to_date("snapshot_ts").alias("d")).count().collect())
    assert {r["d"]: r["count"] for r in bronze} == {
        d: r["bronze_market_rows"] for d, r in got.items()}
    gold = jobs.daily_divergence(spark, sf0001).groupBy("snapshot_date").count().collect()
    for r in gold:
        assert got[r["snapshot_date"]]["gold_rows"] == r["count"]


def test_later_snapshot_may_add_a_field(spark):
    path = tempfile.mkdtemp(prefix="drift-") + "/market_snapshots.parquet"
    first = market_frame(spark, [market("2026-07-01 08:01", question("A"), "0.4", "0.6")])
    append_snapshot(first.drop("one_day_price_change", "_dlt_load_id"), path, "1")
    later = market_frame(spark, [market("2026-07-02 08:01", question("A"), "0.5", "0.5")])
    later = later.drop("_dlt_load_id").withColumn("one_day_price_change", F.lit(0.1))
    assert append_snapshot(later, path, "2") == 1
    rows = {r["_dlt_load_id"]: r["one_day_price_change"]
            for r in scan_bronze(spark, path).collect()}
    assert rows == {"1": None, "2": 0.1}


def test_late_failure_empties_a_gold_day(spark, sf0001):
    """A day whose only market rows are retracted loses its gold rows."""
    history = tempfile.mkdtemp(prefix="hist-")
    odds_frame(spark, [odds_event("2030-07-01 08:00", [
        ("draftkings", "outrights", {"Spain": 2.0, "France": 2.5})])]).write.parquet(
        f"{history}/odds_events.parquet")
    market_frame(spark, []).write.parquet(f"{history}/market_snapshots.parquet")
    for name in SPLIT_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{history}/{name}.parquet")
    # Made-up responses of one market run: a page, then a server error.
    record = {"id": "1", "question": "Will Spain win the 2026 FIFA World Cup?", "slug": "s",
              "eventSlug": "fifa-world-cup-2026", "endDate": "2030-07-19T20:00:00Z",
              "volumeNum": 100, "liquidityNum": 10, "active": True, "closed": False,
              "outcomes": '["Yes", "No"]', "outcomePrices": '["0.4", "0.6"]'}
    arrived = dt.datetime(2030, 7, 1, 9, 0, tzinfo=UTC)

    def response(rid, status, body):
        return (rid, "markets", "2030-07-01T08:01:00+00:00", None, None, 0, status, None, body,
                arrived)

    landing = tempfile.mkdtemp(prefix="landing-")
    warehouse = tempfile.mkdtemp(prefix="gold-")
    spark.createDataFrame([response(1, 200, json.dumps([record]))], LANDED_RESPONSES) \
        .coalesce(1).write.mode("append").parquet(landing)
    ingest.refresh_gold_incremental(spark, [history], landing, warehouse, warehouse + "/_ckpt")
    day = F.col("snapshot_date") == F.lit(dt.date(2030, 7, 1))
    gold_now = read_gold(spark, ingest.gold_path(warehouse)).where(day)
    assert [r["team"] for r in gold_now.collect()] == ["Spain"]
    spark.createDataFrame([response(2, 500, "Internal Server Error")], LANDED_RESPONSES) \
        .coalesce(1).write.mode("append").parquet(landing)
    ingest.refresh_gold_incremental(spark, [history], landing, warehouse, warehouse + "/_ckpt")
    assert read_gold(spark, ingest.gold_path(warehouse)).where(day).count() == 0
