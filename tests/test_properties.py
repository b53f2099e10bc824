"""Properties that hold on any input, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricegap import jobs
from pricegap.operators import flatten_odds, join_child_tables, split_nested
from pricegap.plans import gold, silver
from pricegap.sources import Bronze, loadable_responses
from tests.compare import assert_same_rows, spark_rows

# Datasets whose final plans are inspected without running them.
READ_ONLY = ["silver_odds", "flatten_odds", "silver_odds_split", "silver_odds_all_history",
             "silver_markets", "fair_probabilities", "daily_book_mean", "daily_market_mean",
             "daily_divergence_by_bookmaker", "consensus_fair_probability",
             "match_fair_probabilities", "bookmaker_overround", "price_history", "team_list",
             "latest_bookmaker_board", "top_markets_by_volume", "latest_market_state",
             "feed_health", "snapshot_sizes", "odds_snapshot_sizes", "daily_market_prices",
             "split_layout_orphans", "split_odds_tables", "select_requested_markets",
             "probability_violations", "market_price_violations", "null_counts",
             "quality_report", "triage_responses", "quota_usage", "refresh_touched_dates"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("EvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["silver_odds", "silver_markets", "flatten_odds"])
def test_silver_models_do_not_shuffle(spark, sf0001, name):
    assert "Exchange" not in _plan(getattr(jobs, name)(spark, sf0001))


def test_splitting_then_joining_equals_flattening(spark, sf001):
    events = Bronze(spark, sf001).with_row_ids("odds_events")
    parts = split_nested(events, "_row_id")
    rejoined = join_child_tables(parts["odds_roots"], parts["odds_bookmakers"],
                                 parts["odds_book_markets"], parts["odds_outcomes"])
    assert_same_rows(spark_rows(rejoined), spark_rows(flatten_odds(events.drop("_row_id"))))


def test_fair_probabilities_sum_to_one(spark, sf001):
    b = Bronze(spark, sf001)
    fair = gold.fair_probabilities(silver.silver_odds_all_history(b.odds, *b.split()))
    sums = fair.groupBy("snapshot_ts").agg(F.sum("fair_prob").alias("s"))
    finite = sums.where(~F.isnan("s"))
    assert finite.count() > 0
    assert finite.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            b = Bronze(spark, sf001)
            results.append(spark_rows(gold.daily_divergence_by_bookmaker(
                silver.silver_odds_all_history(b.odds, *b.split()),
                silver.silver_markets(b.markets))))
        assert_same_rows(results[0], results[1], tol=1.0001e-4)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_split_tables_count_every_list_entry(spark, sf001):
    """The split job's tables hold one row per event, bookmaker, market and
    outcome entry, counted directly from the nested lists; every child's
    parent id names a row of its parent table."""
    got = jobs.split_odds_tables(spark, sf001)
    counts = {r[0]: r[1] for r in got.groupBy("table_name").count().collect()}
    ev = spark.read.parquet(f"{sf001}/odds_events.parquet")
    books = ev.select(F.explode("bookmakers").alias("b"))
    mkts = books.select(F.explode("b.markets").alias("m"))
    outs = mkts.select(F.explode("m.outcomes"))
    assert counts == {"odds_roots": ev.count(), "odds_bookmakers": books.count(),
                      "odds_book_markets": mkts.count(), "odds_outcomes": outs.count()}
    ids = got.select(F.col("table_name").alias("parent_table"), F.col("_dlt_id").alias("pid"))
    parent_of = {"odds_bookmakers": "odds_roots", "odds_book_markets": "odds_bookmakers",
                 "odds_outcomes": "odds_book_markets"}
    for child, parent in parent_of.items():
        kids = got.where(F.col("table_name") == child).select(F.col("_dlt_parent_id").alias("pid"))
        found = ids.where(F.col("parent_table") == parent).select("pid")
        assert kids.join(found, "pid", "left_anti").count() == 0
    assert got.select("_dlt_id").distinct().count() == got.count()


def test_split_tables_rebuild_the_quotes(spark, sf0001):
    stacked = jobs.split_odds_tables(spark, sf0001)
    tables = [stacked.where(F.col("table_name") == name)
              for name in ("odds_roots", "odds_bookmakers", "odds_book_markets", "odds_outcomes")]
    assert_same_rows(spark_rows(join_child_tables(*tables)),
                     spark_rows(flatten_odds(Bronze(spark, sf0001).odds)))


def test_row_ids_survive_a_rewrite(spark, sf0001, tmp_path):
    events = Bronze(spark, sf0001).odds
    events.unionByName(events.limit(3)).repartition(5).write.parquet(f"{tmp_path}/a/odds_events.parquet")
    spark.read.parquet(f"{tmp_path}/a/odds_events.parquet").coalesce(1).write.parquet(
        f"{tmp_path}/b/odds_events.parquet")
    one, two = ([r[0] for r in Bronze(spark, f"{tmp_path}/{x}").with_row_ids("odds_events")
                 .select("_row_id").collect()] for x in "ab")
    assert sorted(one) == sorted(two) and len(set(one)) == len(one) == events.count() + 3


def test_only_bodies_that_load_are_shuffled(spark, sf0001):
    plan = loadable_responses(Bronze(spark, sf0001).landed, "markets")._jdf.queryExecution().optimizedPlan()
    lines = plan.toString().splitlines()
    assert "Aggregate" in lines[0] and any("status" in line and "= 200" in line for line in lines[1:])


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_markets_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _formatted(jobs.silver_markets(spark, sf0001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert read and all("description" not in line for line in read)
    pushed = " ".join(line for line in plan.splitlines() if line.startswith("PushedFilters:"))
    for condition in ("EqualTo(active,true)", "EqualTo(outcomes,"):
        assert condition in pushed


def test_newest_snapshot_filter_reaches_the_scan(spark, sf0001):
    plan = _formatted(jobs.latest_bookmaker_board(spark, sf0001))
    pushed = [line for line in plan.splitlines()
              if line.startswith("PushedFilters:") and "EqualTo(snapshot_ts," in line]
    assert pushed, "the newest snapshot is not pushed to the odds scans"
