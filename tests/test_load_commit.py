"""Loads that clash, die or bring new fields, and gold shared by both refreshes."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pricegap.functions.labels import format_points
from pricegap.functions.text import json_array_item, parse_price
from pricegap.operators import with_group_share
from pricegap.schemas import LANDED_RESPONSES
from pricegap.sources import publish_table, read_gold
from pricegap.sources.storage import overwrite_partitions


def response(spark, number: int, **fields):
    """A made-up response with one market record."""
    record = {"id": str(number), "question": "Will Spain win the 2026 FIFA World Cup?",
              "outcomes": '["Yes", "No"]', "outcomePrices": '["0.4", "0.6"]', **fields}
    arrived = dt.datetime(2026, 7, 1, 9, 0, tzinfo=dt.timezone.utc)
    row = (number, "markets", "2026-07-01T08:01:00+00:00", None, None, 0, 200, None,
           json.dumps([record]), arrived)
    return spark.createDataFrame([row], LANDED_RESPONSES)


def test_replacing_a_day_keeps_the_rest_of_a_full_build(spark):
    path = tempfile.mkdtemp(prefix="gold-") + "/gold"
    days = spark.createDataFrame(
        [(dt.date(2026, 7, d), "Spain", 0.1 * d, 0.1, 0.0, 0.0, 0.0) for d in (1, 2, 3)],
        "snapshot_date date, team string, draftkings_prob double, polymarket_prob double, "
        "divergence double, abs_divergence double, vig_share double")
    publish_table(days, path)
    overwrite_partitions(days.where("day(snapshot_date) = 2").withColumn("polymarket_prob", F.lit(0.9)), path)
    got = {r["snapshot_date"].day: r["polymarket_prob"] for r in read_gold(spark, path).collect()}
    assert got == {1: 0.1, 2: 0.9, 3: 0.1}


@pytest.mark.parametrize("text, price", [
    ('["0.4", "0.6"]', 0.4), ('["0.4", "0.6"] x', None), ('["0.4", "0.6"]]', None), ('["0.4", "0.6"', None),
    ('["0.4", "0.6"]}', None), ('["0.4", "0.6"]} x', None), ('["0.4", "0.6"], "w": 1', None), ("['0.4', '0.6']", None),
    ('["0.4\\n", "0.6"]', None), ("[null]", None), ("[]", None), (None, None)])
def test_price_texts(spark, text, price):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(parse_price(json_array_item(F.col("t"), 0))).first()[0] == price


def test_labels_have_no_grouping_commas(spark):
    assert spark.range(1).select(format_points(F.lit(12.0))).first()[0] == "1200.0 pts"


def test_shares_read_their_input_once(spark, sf0001):
    frame = with_group_share(spark.read.parquet(f"{sf0001}/odds_outcomes.parquet"), "price", ["name"], "share")
    assert frame._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
