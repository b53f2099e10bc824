"""Hand-computed examples: the gold table and the reports over a few rows,
and the edge cases each rule of the warehouse has to get right."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricegap.functions import (format_count, format_percent, format_signed_percent, parse_snapshot_time,
                                snapshot_date)
from pricegap.plans import gold, quality, reports, silver
from tests.builders import market, market_frame, odds_event, odds_frame, question

DAY = dt.date(2026, 7, 1)
OUT = "outrights"


def golden_odds(spark):
    return odds_frame(spark, [
        odds_event("2026-07-01 08:00", [
            ("draftkings", OUT, {"Spain": 2.0, "France": 2.5, "Brazil": 5.0, "Italy": 1.0})]),
        odds_event("2026-07-01 20:00", [
            ("draftkings", OUT, {"Spain": 1.6, "France": 2.5, "Brazil": 4.0}),
            ("fanduel", OUT, {"Spain": 2.0, "France": 2.0})]),
    ])


def golden_markets(spark):
    rows = []
    for at, prices in (("2026-07-01 08:01", (0.40, 0.36, 0.02)),
                       ("2026-07-01 20:01", (0.50, 0.40, 0.02))):
        for i, (team, yes) in enumerate(zip(("Spain", "FRANCE", "Japan"), prices)):
            rows.append(market(at, question(team), str(yes), str(round(1 - yes, 2)),
                               market_id=str(i)))
    return market_frame(spark, rows)


def _gold(spark, odds=None, markets=None):
    quotes = silver.silver_odds(odds if odds is not None else golden_odds(spark))
    mk = silver.silver_markets(markets if markets is not None else golden_markets(spark))
    return gold.daily_divergence(quotes, mk)


def test_golden_gold_table(spark):
    rows = {r["team"]: r for r in _gold(spark).collect()}
    assert set(rows) == {"Spain", "France"}  # Brazil counts in the total only
    assert tuple(rows["France"])[2:] == (0.3387, 0.38, -0.0413, 0.0413, 0.0613)
    assert tuple(rows["Spain"])[2:] == (0.4724, 0.45, 0.0224, 0.0224, 0.0901)
    assert {r["snapshot_date"] for r in rows.values()} == {DAY}


def test_golden_reports(spark):
    g = _gold(spark)
    head = reports.headline_metrics(g).first()
    assert (head["teams_tracked"], head["largest_team"]) == (2, "France")
    assert (head["largest_label"], head["mean_vig_label"]) == ("4.1 pts", "7.6 pts")
    assert head["latest_label"] == "01 Jul 2026"
    assert reports.latest_bookmaker_board(silver.silver_odds(golden_odds(spark))).count() == 5
    movement = reports.price_movement(silver.silver_markets(golden_markets(spark)), g, k=4)
    assert [r["team"] for r in movement.collect()] == ["Spain", "Spain"]
    order = [r["team"] for r in reports.divergence_leaderboard(g).collect()]
    assert order == ["France", "Spain"]


def test_vig_shares_sum_to_one_per_snapshot(spark):
    fair = gold.fair_probabilities(silver.silver_odds(golden_odds(spark)))
    sums = fair.groupBy("snapshot_ts").agg(F.sum("fair_prob").alias("s")).collect()
    assert len(sums) == 2 and all(abs(r["s"] - 1.0) < 1e-12 for r in sums)


def test_invalid_prices_drop_without_error(spark):
    odds = odds_frame(spark, [odds_event("2026-07-01 08:00", [
        ("draftkings", OUT, {"A": 1.0, "B": 0.0, "C": -3.0, "D": None, "E": 2.0})])])
    q = silver.silver_odds(odds).collect()
    assert [(r["outcome_name"], r["implied_probability"]) for r in q] == [("E", 0.5)]


def test_empty_lists_give_no_quotes(spark):
    rows = [odds_event("2026-07-01 08:00", [])]
    rows.append(odds_event("2026-07-01 08:00", [("draftkings", OUT, {})], event_id="e2"))
    assert silver.silver_odds(odds_frame(spark, rows)).count() == 0


def test_other_bookmaker_or_sport_leaves_gold_alone(spark):
    base = sorted(tuple(r) for r in _gold(spark).collect())
    extra = golden_odds(spark).unionByName(odds_frame(spark, [
        odds_event("2026-07-01 08:00", [("fanduel", OUT, {"Spain": 1.1, "France": 1.2})],
                   event_id="e3"),
        odds_event("2026-07-01 08:00", [("draftkings", OUT, {"Spain": 1.5})],
                   sport="tennis_atp_wimbledon", event_id="e4")]))
    assert sorted(tuple(r) for r in _gold(spark, odds=extra).collect()) == base


def test_two_spellings_give_two_rows_and_aliases_none(spark):
    markets = golden_markets(spark).unionByName(market_frame(spark, [
        market("2026-07-01 08:01", question("SPAIN"), "0.30", "0.70", market_id="9"),
        market("2026-07-01 08:01", question("United States"), "0.10", "0.90", market_id="8")]))
    odds = golden_odds(spark).unionByName(odds_frame(spark, [
        odds_event("2026-07-01 09:00", [("draftkings", OUT, {"USA": 10.0})], event_id="u")]))
    rows = _gold(spark, odds=odds, markets=markets).where(F.col("team") == "Spain").collect()
    assert sorted(r["polymarket_prob"] for r in rows) == [0.3, 0.45]
    assert _gold(spark, odds=odds, markets=markets).where(F.col("team") == "USA").count() == 0


def test_rounding_happens_last(spark):
    odds = odds_frame(spark, [odds_event("2026-07-01 08:00", [
        ("draftkings", OUT, {"X": 1 / 0.12344, "Rest": 1 / (1 - 0.12344)})])])
    markets = market_frame(spark, [market("2026-07-01 08:01", question("X"), "0.12336",
                                          "0.87664")])
    row = _gold(spark, odds=odds, markets=markets).first()
    assert (row["draftkings_prob"], row["polymarket_prob"]) == (0.1234, 0.1234)
    assert row["divergence"] == 0.0001


def test_binary_outcomes_compare_as_text(spark):
    markets = market_frame(spark, [
        market("2026-07-01 08:01", question("A"), "0.4", "0.6", outcomes='["Yes","No"]'),
        market("2026-07-01 08:01", question("B"), "0.4", "0.6", outcomes='["No", "Yes"]'),
        market("2026-07-01 08:01", "will C win the 2026 FIFA World Cup?", "0.4", "0.6")])
    rows = silver.silver_markets(markets).collect()
    assert len(rows) == 1 and rows[0]["world_cup_team"] is None


def test_offset_moves_the_day(spark):
    df = spark.range(1).select(snapshot_date(parse_snapshot_time(
        F.lit("2026-07-01T23:30:00-02:00"))).alias("d"))
    assert df.first()["d"] == dt.date(2026, 7, 2)


def test_board_can_be_empty(spark):
    odds = odds_frame(spark, [
        odds_event("2026-07-01 08:00", [("draftkings", OUT, {"A": 2.0})]),
        odds_event("2026-07-01 20:00", [("exchange", "outrights_lay", {"A": 2.1})],
                   event_id="lay")])
    assert reports.latest_bookmaker_board(silver.silver_odds(odds)).count() == 0


def test_tie_goes_to_first_team_by_name(spark):
    g = spark.createDataFrame(
        [(DAY, "Zeta", 0.3, 0.2, 0.1, 0.1, 0.01), (DAY, "Alpha", 0.3, 0.4, -0.1, 0.1, 0.01)],
        "snapshot_date date, team string, draftkings_prob double, polymarket_prob double, "
        "divergence double, abs_divergence double, vig_share double")
    assert reports.headline_metrics(g).first()["largest_team"] == "Alpha"


@pytest.mark.parametrize("prices,kept,fails", [
    ('["0.4"]', True, False),
    ('["0.9", "0.9"]', True, True),
    ('["1.2", "-0.2"]', True, True),
    ("[]", False, False),
    ("[null]", False, False),
    ('["n/a"]', False, False),
    ('["0.4", "0.6"', False, False),
])
def test_price_parsing_and_checks(spark, prices, kept, fails):
    markets = market_frame(spark, [market("2026-07-01 08:01", question("A"), "", prices=prices)])
    parsed = silver.silver_markets(markets)
    assert (parsed.count() == 1) is kept
    assert (quality.market_price_violations(parsed).count() == 1) is fails


def test_cap_keeps_exactly_the_top_n(spark):
    rows = [market("2026-07-01 08:01", question(f"T{i}"), "0.1", "0.9", market_id=str(i),
                   volume=float(i)) for i in range(350)]
    top = reports.top_markets_by_volume(market_frame(spark, rows), 300)
    got = top.agg(F.count(F.lit(1)), F.min("volume_num"), F.max("rank")).first()
    assert tuple(got) == (300, 50.0, 300)


def test_mean_not_latest_of_two_snapshots(spark):
    rows = {r["team"]: r for r in gold.daily_market_mean(
        silver.silver_markets(golden_markets(spark))).collect()}
    assert rows["Spain"]["market_prob"] == pytest.approx(0.45)


def test_labels_of_shares_and_counts(spark):
    row = spark.range(1).select(
        format_percent(F.lit(0.1234)), format_percent(F.lit(12.0)), format_percent(F.lit(None).cast("double")),
        format_signed_percent(F.lit(0.0123)), format_signed_percent(F.lit(-0.5)), format_count(F.lit(1234))).first()
    assert tuple(row) == ("12.3%", "1200.0%", None, "+1.23%", "-50.00%", "1,234 rows")
