"""What landed records hold, read from their JSON text by Python for comparison."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pricegap import jobs
from pricegap.plans import fields
from tests.compare import assert_same_rows, spark_rows

KNOWN = {source: {tuple(p) for p in paths} for source, paths in fields.KNOWN_LEAVES.items()}
LISTS = {source: {tuple(p) for p in paths} for source, paths in fields.KNOWN_LISTS.items()}
KINDS = {str: "text", bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}


def instant(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def loaded_records(path):
    """source, snapshot time and record of everything a load stores."""
    responses = {r["response_id"]: r for r in pq.read_table(path).to_pylist()}.values()
    failed = {(r["source"], r["snapshot_ts"]) for r in responses
              if r["status"] >= 400 and not (r["source"] == "odds" and r["status"] in (404, 422))}
    for r in responses:
        if r["status"] == 200 and (r["source"], r["snapshot_ts"]) not in failed:
            for record in json.loads(r["body"] or "[]"):
                yield r["source"], instant(r["snapshot_ts"]), r, record


def values(value, path, source):
    if path in KNOWN[source]:
        return
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from values(inner, (*path, key), source)
    elif isinstance(value, list):
        for item in value:
            yield from values(item, path, source)
    elif path not in LISTS[source]:
        yield path, value


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_field_is_listed(spark, request, folder):
    root = request.getfixturevalue(folder)
    seen = defaultdict(list)
    for source, when, _, record in loaded_records(f"{root}/landed_responses.parquet"):
        for key, value in record.items():
            seen[source, key].append((when, value))
    expected = []
    for (source, key), found in seen.items():
        filled = [v for _, v in found if v is not None]
        times = [t for t, _ in found]
        expected.append((source, key, len(found), len(filled), tuple(sorted({KINDS[type(v)] for v in filled})),
                         min(times), max(times)))
    assert_same_rows(spark_rows(jobs.feed_fields(spark, root)), expected)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_undeclared_values_are_kept_at_any_depth(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = []
    for source, when, _, record in loaded_records(f"{root}/feed_deliveries.parquet"):
        for path, value in values(record, (), source):
            kind = "null" if value is None else KINDS[type(value)]
            text = value if kind == "text" else str(value).lower() if kind == "boolean" else None
            expected.append((source, when, record["id"], path, kind, text, float(value) if kind == "number" else None))
    assert len(expected) > 100
    assert_same_rows(spark_rows(jobs.load_every_field(spark, root)), expected)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_loaded_odds_match_their_json_price_by_price(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = jobs.load_odds_responses(spark, root)
    records = [r for r in loaded_records(f"{root}/landed_responses.parquet") if r[0] == "odds"]
    assert_same_rows(spark_rows(got.select("id", "snapshot_ts", "sport_key_requested", "market_requested", "home_team")),
                     [(e["id"], when, r["sport_key"], r["market"], e["home_team"]) for _, when, r, e in records])

    def prices(events):
        """Every price with its place in the event's lists."""
        return [(e["id"], i, b["key"], j, m["key"], k, o["name"], None if o["price"] is None else float(o["price"]))
                for e in events for i, b in enumerate(e["bookmakers"] or []) for j, m in enumerate(b["markets"] or [])
                for k, o in enumerate(m["outcomes"] or [])]

    assert_same_rows(prices(got.collect()), prices(e for _, _, _, e in records))
