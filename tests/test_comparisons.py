"""Alerts, lead and lag, team names, bets and lines against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricegap import jobs
from pricegap.functions import team_key
from pricegap.operators import flatten_odds
from pricegap.plans import alerts, briefing, forecasts, lead_lag, matches, silver, teams
from pricegap.plans.market_versions import DETAILS, VERSION_COLUMNS, extend_versions, market_versions
from pricegap.schemas import GOLD, SPLIT_SCHEMAS
from pricegap.sources import Bronze
from tests.builders import market, market_frame, question
from tests.compare import assert_same_rows, spark_rows

DAY = dt.date(2026, 7, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


# --- merged odds history ----------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merged_history_flattens_to_all_quotes(spark, request, folder):
    root = request.getfixturevalue(folder)
    merged = jobs.merge_odds_history(spark, root)
    assert_same_rows(spark_rows(silver.filter_valid_odds(flatten_odds(merged))),
                     spark_rows(jobs.silver_odds_all_history(spark, root)))
    b = Bronze(spark, root)
    assert merged.count() == b.odds.count() + b.table("odds_roots").count()
    assert merged.columns == [*silver.ODDS_BRONZE_COLUMNS, "_dlt_load_id"]


def test_lists_are_rebuilt_in_order(spark):
    def frame(name, *rows):
        return spark.createDataFrame(rows, SPLIT_SCHEMAS[name])

    roots = frame("odds_roots", *[(i, "l", None, "s", "h2h", i, "s", None, None, None, None) for i in ("r1", "r2")])
    books = frame("odds_bookmakers", ("b2", "r1", 7, "second", None, None), ("b1", "r1", 0, "first", None, None),
                  ("b3", "gone", 0, "orphan", None, None))
    markets = frame("odds_book_markets", ("m1", "b1", 0, "h2h", None), ("m2", "b3", 0, "h2h", None))
    outcomes = frame("odds_outcomes", ("o3", "m1", 1, "tie b", 2.0), ("o2", "m1", 1, "tie a", None),
                     ("o1", "m1", 0, None, float("nan")), ("o4", "m2", 0, "lost", 3.0))
    got = {r["id"]: r["bookmakers"] for r in silver.nest_split(roots, books, markets, outcomes).collect()}
    assert got["r2"] == []
    assert [(b["key"], len(b["markets"])) for b in got["r1"]] == [("first", 1), ("second", 0)]
    quoted = [(o["name"], o["price"]) for o in got["r1"][0]["markets"][0]["outcomes"]]
    assert quoted[1:] == [("tie a", None), ("tie b", 2.0)] and quoted[0][0] is None and math.isnan(quoted[0][1])


# --- alerts -----------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def gold(spark):
    """Made-up gold rows with gaps, repeats and missing values."""
    draw = random.Random(5)
    rows = []
    for team in ("Spain", "spain", "Peru", None):
        for n in range(60):
            for _ in range(draw.choice([0, 1, 1, 1, 2])):
                price, gap = draw.choice([0.1, 0.2, None]), draw.choice([0.0, 0.01, 0.02, 0.03, float("nan")])
                rows.append((day(n), team, 0.1 + gap, price, gap, gap, 0.01))
    return spark.createDataFrame(rows, GOLD)


def expected_alerts(rows):
    best = {}
    for r in rows:
        if r["team"] is not None and r["polymarket_prob"] is not None and not math.isnan(r["abs_divergence"]):
            key, rank = (r["team"], r["snapshot_date"]), (-r["abs_divergence"], r["polymarket_prob"])
            if key not in best or rank < best[key][0]:
                best[key] = rank, r
    out, was_high, last = [], {}, {}
    for (team, date), (_, r) in sorted(best.items(), key=lambda kv: kv[0]):
        high = r["abs_divergence"] > 0.125 * r["polymarket_prob"]
        if high and not was_high.get(team) and (team not in last or (date - last[team]).days >= 3):
            last[team] = date
            out.append((date, team, r["draftkings_prob"], r["polymarket_prob"], r["divergence"]))
        was_high[team] = high
    return out


def test_alerts_follow_each_team_in_order(spark, gold):
    expected = expected_alerts(gold.collect())
    assert len(expected) > 20
    assert_same_rows(spark_rows(alerts.divergence_alerts(gold)), expected)


def test_alert_history_takes_each_alert_once(spark, gold):
    path = tempfile.mkdtemp(prefix="alerts-") + "/history"
    found = alerts.divergence_alerts(gold)
    early = found.where(F.col("snapshot_date") < day(30))
    assert alerts.record_alerts(early, path).count() == early.count()
    for _ in range(2):
        assert_same_rows(spark_rows(alerts.record_alerts(found, path)), spark_rows(found))
    # Revised gold that moves an alert by a day raises no second one.
    moved = found.withColumn("snapshot_date", F.date_add("snapshot_date", 1))
    history = alerts.record_alerts(moved, path)
    dates = defaultdict(list)
    for r in history.orderBy("snapshot_date").collect():
        dates[r["team"]].append(r["snapshot_date"])
    assert all((b - a).days >= 3 for d in dates.values() for a, b in zip(d, d[1:]))


# --- lead and lag -----------------------------------------------------------------------------

def test_lags_match_plain_correlations_and_swap_signs(spark):
    draw = random.Random(8)
    book, market_rows, value = [], [], 0.5
    for n in range(50):
        value += draw.choice([-0.02, 0.01, 0.03])
        if n % 11:
            book += [(day(n), "Spain", value), (day(n), " SPAIN", value + 0.01)]
        market_rows.append((day(n + 2), "spain", value))
        market_rows.append((day(n), "Flat", 0.3))
        book.append((day(n), "flat", draw.random()))
    schema = "snapshot_date date, team string, {} double"
    b = spark.createDataFrame(book + [(day(3), None, 0.1), (day(3), "Spain", None)], schema.format("book_prob"))
    m = spark.createDataFrame(market_rows + [(day(4), "spain", float("nan"))], schema.format("market_prob"))
    got = {(r["team"], r["lag_days"]): (r["pairs"], r["correlation"]) for r in lead_lag.lead_lag(b, m).collect()}

    def changes(rows, team):
        daily = defaultdict(list)
        for date, name, v in rows:
            if name.strip().lower() == team:
                daily[date].append(v)
        means = {d: sum(v) / len(v) for d, v in daily.items()}
        return {d: v - means[d - dt.timedelta(days=1)] for d, v in means.items() if d - dt.timedelta(days=1) in means}

    left, right = changes(book, "spain"), changes(market_rows, "spain")
    for lag in range(-3, 4):
        pairs = [(x, right[d + dt.timedelta(days=lag)]) for d, x in left.items() if d + dt.timedelta(days=lag) in right]
        mx, my = (sum(c) / len(pairs) for c in zip(*pairs))
        top = sum((x - mx) * (y - my) for x, y in pairs)
        r = top / math.sqrt(sum((x - mx) ** 2 for x, _ in pairs) * sum((y - my) ** 2 for _, y in pairs))
        assert got["spain", lag] == (len(pairs), pytest.approx(r))
        assert got["flat", lag][1] is None
    assert got["spain", 2][1] == pytest.approx(1)  # the bookmaker moves two days before the market
    swapped = lead_lag.lead_lag(m.withColumnRenamed("market_prob", "book_prob"), b.withColumnRenamed("book_prob", "market_prob"))
    assert {(r["team"], -r["lag_days"]): r["pairs"] for r in swapped.collect()} == {k: v[0] for k, v in got.items()}


# --- team names -------------------------------------------------------------------------------

def entities(spark, quoted, traded):
    quotes = spark.createDataFrame([("soccer_fifa_world_cup_winner", n, b, t) for n, b, t in quoted],
                                   "sport_key string, outcome_name string, bookmaker string, snapshot_ts int")
    found = teams.resolve_team_names(quotes, spark.createDataFrame([(n,) for n in traded], "world_cup_team string")).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r["entity"]].add(r["name"])
        assert (r["in_odds"], r["in_markets"]) == (r["name"] in {q[0] for q in quoted}, r["name"] in traded)
    return {frozenset(g) for g in groups.values()}


def test_spellings_share_an_entity_unless_a_book_quotes_both(spark):
    quoted = [("Côte Kalinia", "a", 1), ("COTE-KALINIA ", "b", 1), ("The Isles", "a", 1), ("isles ", "b", 1),
              ("Theland", "a", 1), ("Land", "a", 1), ("İor", "a", 1), ("ior", "b", 2), ("Straße", "a", 1), ("STRASSE", "b", 1),
              ("USA", "a", 1), ("United States", "b", 1), ("N. Macedonia", "a", 1), ("North Macedonia", "b", 1),
              ("S. Korea", "a", 1), ("South Korea", "b", 1), ("Korea Republic", "c", 1),
              ("Holland", "a", 3), ("Netherlands", "a", 3), ("N. Land", "a", 1), ("New Land", "b", 1), ("North Land", "c", 1)]
    traded = ["United States of America", "côte kalinia", None]
    expected = {frozenset(g) for g in (
        {"Côte Kalinia", "COTE-KALINIA ", "côte kalinia"}, {"The Isles", "isles "}, {"Theland"}, {"Land"}, {"İor", "ior"},
        {"Straße", "STRASSE"}, {"USA", "United States", "United States of America"}, {"N. Macedonia", "North Macedonia"},
        {"S. Korea", "South Korea", "Korea Republic"}, {"Holland"}, {"Netherlands"}, {"N. Land"}, {"New Land"}, {"North Land"})}
    assert entities(spark, quoted, traded) == expected
    assert entities(spark, quoted[::-1] * 2, traded * 2) == expected


# --- matches ----------------------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_sure_bets_match_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = defaultdict(dict)
    for q in jobs.silver_odds_all_history(spark, root).where("market_type = 'h2h'").collect():
        home, away, odds = q["home_team"], q["away_team"], q["decimal_odds"]
        if None in (home, away) or home == away or not math.isfinite(odds):
            continue
        wanted = {home, away} | ({"Draw"} if q["sport_key"].startswith("soccer") else set())
        if q["outcome_name"] in wanted:
            match = found[q["snapshot_ts"], q["sport_key"], home, away, frozenset(wanted)]
            rank = (-odds, q["bookmaker"] is None, q["bookmaker"])
            match[q["outcome_name"]] = min(match.get(q["outcome_name"], rank), rank)
    expected = []
    for (*match, wanted), best in found.items():
        total = sum(-1 / r[0] for r in best.values())
        if len(best) == len(wanted) and total < 1 - 1e-9:
            expected += [(*match, name, r[2], -r[0], -1 / r[0] / total, 1 / total - 1) for name, r in best.items()]
    assert_same_rows(spark_rows(jobs.sure_bets(spark, root)), expected)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_lines_match_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    b = Bronze(spark, root)
    events = silver.merge_odds_history(b.odds, *b.split())
    found = defaultdict(lambda: defaultdict(dict))
    for e in events.collect():
        if e["market_requested"] == "h2h" and e["commence_time"] and e["snapshot_ts"] < e["commence_time"]:
            for book in e["bookmakers"] or []:
                for m in book["markets"] or []:
                    for o in (m["outcomes"] or []) if m["key"] == "h2h" else []:
                        if o["price"] is not None and 1 < o["price"] < math.inf:
                            own = found[e["sport_key_requested"], e["id"], e["snapshot_ts"]][book["key"]]
                            own[o["name"]] = max(own.get(o["name"], 0), o["price"])
    lines = defaultdict(list)
    for (sport, match, ts), books in found.items():
        names = set().union(*books.values())
        full = [{n: 1 / p / sum(1 / q for q in own.values()) for n, p in own.items()}
                for own in books.values() if set(own) == names]
        for name in names if full else ():
            lines[sport, match, name].append((ts, sum(own[name] for own in full) / len(full)))
    expected = []
    for key, points in lines.items():
        (opened, first), (closed, last) = min(points), max(points)
        expected.append((*key, opened, closed, first, last, last - first))
    assert expected
    assert_same_rows(spark_rows(matches.line_movement(events)), expected)
    assert_same_rows(spark_rows(matches.line_movement(events.unionByName(events))), expected)


# --- versions of market details -----------------------------------------------------------------

def expected_versions(rows):
    def rank(value):
        return (value is not None, value if value is not None else 0)

    once = defaultdict(dict)
    for r in rows:
        details = tuple(r[c] for c in DETAILS)
        own = once[r["id"]]
        own[r["snapshot_ts"]] = min(own.get(r["snapshot_ts"], details), details, key=lambda d: tuple(map(rank, d)))
    out = []
    for market_id, snapshots in once.items():
        spans = []
        for ts, details in sorted(snapshots.items()):
            if spans and spans[-1][2] == details:
                spans[-1][1] += 1
            else:
                spans.append([ts, 1, details])
        ends = [s[0] for s in spans[1:]] + [None]
        out += [(market_id, start, end, n, *details) for (start, n, details), end in zip(spans, ends)]
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_versions_match_a_plain_walk_and_can_be_extended(spark, request, folder):
    markets = Bronze(spark, request.getfixturevalue(folder)).markets.where("cast(id as bigint) % 5 = 0")
    expected = expected_versions(markets.collect())
    path = tempfile.mkdtemp(prefix="versions-") + "/market_versions"
    cuts = sorted({r[0] for r in markets.select("snapshot_ts").distinct().collect()})
    ended = set()
    for cut in (cuts[len(cuts) // 3], cuts[-1], cuts[-1]):
        micros = int(cut.replace(tzinfo=dt.timezone.utc).timestamp()) * 10 ** 6 + cut.microsecond
        found = extend_versions(spark, markets.where(F.unix_micros("snapshot_ts") <= micros), path)
        rows = set(spark_rows(found))
        assert ended <= rows  # versions that ended earlier are as they were
        ended = {r for r in rows if r[2] is not None}
    assert found.columns == VERSION_COLUMNS
    assert_same_rows(spark_rows(found), expected)


def test_versions_sort_no_snapshot_with_its_details(spark, sf0001, capsys):
    """Only the distinct details of a market are ordered, so a task's memory doesn't follow their repeats."""
    market_versions(Bronze(spark, sf0001).markets).explain()
    assert "SortAggregate" not in capsys.readouterr().out


# --- briefing, order and clocks -----------------------------------------------------------------

def test_briefing_lines(spark):
    rows = [(DAY, "Spain", 0.123, 0.119, 0.004, 0.004, 0.01), (DAY, "Peru", None, float("nan"), None, None, None),
            (DAY, "Chile", 0.1, 0.1, -0.0, 0.0, 0.01), (day(-1), "Old", 0.1, 0.2, -0.1, 0.1, 0.01)]
    health = spark.createDataFrame([("bookmaker_odds", 7), ("polymarket_markets", 1234)], "source string, rows bigint")
    got = [tuple(r) for r in briefing.daily_briefing(spark.createDataFrame(rows, GOLD), health).orderBy("section", "position").collect()]
    assert got == [
        ("divergence", 1, "Spain", "12.3% / 11.9% / +0.40%"), ("divergence", 2, "Chile", "10.0% / 10.0% / +0.00%"),
        ("divergence", 3, "Peru", "nan% / nan% / +nan%"),
        ("feeds", 1, "bronze.polymarket_markets", "1,234 rows"), ("feeds", 2, "bronze.bookmaker_odds", "7 rows"),
        ("headline", 1, "Latest snapshot", "01 Jul 2026"), ("headline", 2, "Teams tracked", "3"),
        ("headline", 3, "Largest divergence", "0.4 pts"), ("headline", 4, "Avg bookmaker margin (vig share)", "1.0 pts")]
    empty = briefing.daily_briefing(spark.createDataFrame([], GOLD), health).collect()
    assert [r["value"] for r in empty if r["section"] == "headline"] == [None, "0", None, None]
    assert not [r for r in empty if r["section"] == "divergence"]


ORDERS = {"divergence_history": lambda r: (r["snapshot_date"], r["team"]), "price_history": lambda r: r["snapshot_ts"],
          "price_movement": lambda r: r["snapshot_ts"], "team_list": lambda r: r[0],
          "source_comparison": lambda r: (-r["probability"], r["team"])}


@pytest.mark.parametrize("name", ORDERS)
def test_reports_come_in_order(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    keys = list(map(ORDERS[name], rows))
    assert len(set(keys)) > 5 and keys == sorted(keys)


def test_only_edge_spaces_leave_a_team_key(spark):
    names = [" Spain ", "Spain \n", "\tSpain"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(team_key(F.col("n"))).collect()]
    assert got == ["spain", "spain \n", "\tspain"]


def test_markets_end_by_utc_when_local_clocks_go_back(spark, monkeypatch):
    """In London, 01:30 on 25 October 2026 happens twice."""
    import time
    monkeypatch.setenv("TZ", "Europe/London")
    time.tzset()
    try:
        rows = market_frame(spark, [market("2026-10-25 00:30", question("A"), "0.4", "0.6")])
        ending = rows.withColumn("end_date", F.expr("timestamp'2026-10-25T01:00:00Z'"))
        assert forecasts.market_calibration(ending).isEmpty()
        ended = rows.withColumn("end_date", F.expr("timestamp'2026-10-25T00:30:00Z'"))
        assert forecasts.market_calibration(ended).count() == 1
        assert forecasts.market_calibration(rows.limit(0)).isEmpty()
    finally:
        monkeypatch.undo()
        time.tzset()
