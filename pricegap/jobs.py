"""One entry point per dataset: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the bronze Parquet tables (``market_snapshots``,
``odds_events``, the four split odds tables, ``landed_responses`` and
``request_plan``).  Jobs that store tables write them under a fresh folder
below the session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.functions import snapshot_date
from pricegap.operators import flatten_odds as nested_flatten
from pricegap.operators import orphan_counts, split_nested
from pricegap.plans import (alerts, briefing, fields, forecasts, layers, load, matches, monitoring, quality, reports,
                            requests, silver, teams)
from pricegap.plans import gold as gold_plan
from pricegap.plans import lead_lag as lead_lag_plan
from pricegap.plans import market_versions as versions
from pricegap.session import ensure_checkpoint_dir, new_work_dir
from pricegap.sources import Bronze, landing, publish_table, publish_view, read_gold, table_path
from pricegap.sources.bronze import DELIVERIES, LANDED
from pricegap.sources.versioned import VersionedTable
from pricegap.streaming import ingest

log = logging.getLogger("pricegap")


def _bronze(spark: SparkSession, root: str) -> Bronze:
    return Bronze(spark, root)


def _quotes(b: Bronze) -> DataFrame:
    return silver.silver_odds_all_history(b.odds, *b.split())


def _markets(b: Bronze) -> DataFrame:
    return silver.silver_markets(b.markets)


def _gold(b: Bronze) -> DataFrame:
    return gold_plan.daily_divergence(_quotes(b), _markets(b))


def _stored_gold(spark: SparkSession, b: Bronze) -> DataFrame:
    """Gold built once and checkpointed to the shared checkpoint folder.

    Reports and checks make several passes over gold (the newest day, then
    its rows); reading the small checkpoint instead of re-running the plan
    over the whole bronze history keeps every pass cheap and cuts the
    lineage, so a lost executor re-reads the checkpoint."""
    ensure_checkpoint_dir(spark)
    return _gold(b).checkpoint(eager=True)


# --- silver -------------------------------------------------------------------------------

def silver_odds(spark: SparkSession, root: str) -> DataFrame:
    """Flat quotes of the nested odds history, published as view ``silver_odds``."""
    return publish_view(silver.silver_odds(_bronze(spark, root).odds), "silver_odds")


def flatten_odds(spark: SparkSession, root: str) -> DataFrame:
    """Every quoted outcome of nested odds, invalid prices included."""
    return nested_flatten(_bronze(spark, root).odds)


def silver_odds_split(spark: SparkSession, root: str) -> DataFrame:
    """Flat quotes of the older split-layout odds history."""
    return silver.silver_odds_split(*_bronze(spark, root).split())


def silver_odds_all_history(spark: SparkSession, root: str) -> DataFrame:
    """Flat quotes over both odds layouts."""
    return _quotes(_bronze(spark, root))


def merge_odds_history(spark: SparkSession, root: str) -> DataFrame:
    """Both odds layouts as one table of nested events, stored and read back."""
    b = _bronze(spark, root)
    table = VersionedTable(spark, new_work_dir(spark, "merge-odds") + "/odds_events.parquet")
    merged = silver.merge_odds_history(b.odds, *b.split())
    table.replace(merged.withColumn("snapshot_date", snapshot_date(F.col("snapshot_ts"))))
    return table.read().drop("snapshot_date")


def silver_markets(spark: SparkSession, root: str) -> DataFrame:
    """Parsed open binary markets, published as view ``silver_markets``."""
    return publish_view(_markets(_bronze(spark, root)), "silver_markets")


def exchange_spread(spark: SparkSession, root: str) -> DataFrame:
    """Gap between back and lay prices on betting exchanges."""
    return forecasts.exchange_spread(_quotes(_bronze(spark, root)))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """One-day and one-week price change of every market at every snapshot."""
    return forecasts.price_changes(_bronze(spark, root).markets)


def market_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How well each ended market forecast its outcome."""
    return forecasts.market_calibration(_bronze(spark, root).markets)


def market_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history of every market's details, stored as a fresh table and read back."""
    table = table_path(new_work_dir(spark, "versions"), "market_versions")
    return versions.extend_versions(spark, _bronze(spark, root).markets, table)


# --- gold ---------------------------------------------------------------------------------

def fair_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.fair_probabilities(_quotes(_bronze(spark, root)))


def daily_book_mean(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.daily_book_mean(gold_plan.fair_probabilities(_quotes(_bronze(spark, root))))


def daily_market_mean(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.daily_market_mean(_markets(_bronze(spark, root)))


def daily_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Build gold, replace the gold table in full, check it and read it back."""
    out = new_work_dir(spark, "gold") + "/gold_divergence"
    publish_table(_gold(_bronze(spark, root)), out)
    gold = read_gold(spark, out)
    failures = quality.gold_checks(gold).where(F.col("failures") > 0).count()
    if failures:
        log.warning("gold: %d not-null checks failed", failures)
    return gold


def daily_divergence_by_bookmaker(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return gold_plan.daily_divergence_by_bookmaker(_quotes(b), _markets(b))


def consensus_fair_probability(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.consensus_fair_probability(_quotes(_bronze(spark, root)))


def match_fair_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.match_fair_probabilities(_quotes(_bronze(spark, root)))


def bookmaker_overround(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.bookmaker_overround(_quotes(_bronze(spark, root)))


def resolve_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a World Cup team with the entity it stands for."""
    b = _bronze(spark, root)
    return teams.resolve_team_names(_quotes(b), _markets(b))


def lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per team, how the bookmaker's daily changes go with the market's up to three days apart."""
    return lead_lag_plan.lead_lag(daily_book_mean(spark, root), daily_market_mean(spark, root))


def divergence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts over the whole gold table, added to a fresh alert history and read back."""
    history = table_path(new_work_dir(spark, "alerts"), "alert_history")
    return alerts.record_alerts(alerts.divergence_alerts(_gold(_bronze(spark, root))), history)


def sure_bets(spark: SparkSession, root: str) -> DataFrame:
    """Matches where the best prices of several bookmakers guarantee a profit."""
    return matches.sure_bets(_quotes(_bronze(spark, root)))


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    """How the bookmakers' view of each match moved until its start."""
    b = _bronze(spark, root)
    return matches.line_movement(silver.merge_odds_history(b.odds, *b.split()))


# --- reports ------------------------------------------------------------------------------

def divergence_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.divergence_history(_stored_gold(spark, _bronze(spark, root)))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_history(_markets(_bronze(spark, root)))


def team_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_list(_markets(_bronze(spark, root)))


def latest_bookmaker_board(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_bookmaker_board(_quotes(_bronze(spark, root)))


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_metrics(_stored_gold(spark, _bronze(spark, root)))


def source_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_comparison(_stored_gold(spark, _bronze(spark, root)))


def divergence_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.divergence_leaderboard(_stored_gold(spark, _bronze(spark, root)))


def daily_briefing(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures, every team's comparison and the feeds' sizes as labelled lines."""
    return briefing.daily_briefing(_stored_gold(spark, _bronze(spark, root)), feed_health(spark, root))


def top_teams(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_teams(_stored_gold(spark, _bronze(spark, root)), 4)


def price_movement(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return reports.price_movement(_markets(b), _stored_gold(spark, b), k=4)


def bookmaker_comparison(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return reports.bookmaker_comparison(_quotes(b), _stored_gold(spark, b), k=6)


def top_markets_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_markets_by_volume(_bronze(spark, root).markets, 300)


def latest_market_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_market_state(_bronze(spark, root).markets)


# --- monitoring ---------------------------------------------------------------------------

def feed_health(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return monitoring.feed_health(b.markets, b.odds, b.table("odds_roots"))


def snapshot_sizes(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.snapshot_sizes(_bronze(spark, root).markets)


def odds_snapshot_sizes(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return monitoring.odds_snapshot_sizes(b.odds, *b.split())


def daily_market_prices(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.daily_market_prices(_bronze(spark, root).markets)


def split_layout_orphans(spark: SparkSession, root: str) -> DataFrame:
    return orphan_counts(*_bronze(spark, root).split())


def split_odds_tables(spark: SparkSession, root: str) -> DataFrame:
    """Split nested odds into the four linked tables and stack them.

    ``table_name`` says which table a row is of; columns that its table lacks are
    NULL.  The events are stored with their row ids once, so the four tables don't
    each read and number the history."""
    stored = new_work_dir(spark, "split-odds") + "/events"
    _bronze(spark, root).with_row_ids("odds_events").write.parquet(stored)
    links = ["table_name", "_dlt_id", "_dlt_parent_id", "_dlt_list_idx"]
    tables = [df.withColumn("table_name", F.lit(name))
              for name, df in split_nested(spark.read.parquet(stored), "_row_id").items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return out.select(*links, *(c for c in out.columns if c not in links))


# --- quality ------------------------------------------------------------------------------

def probability_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.probability_violations(_quotes(_bronze(spark, root)))


def market_price_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.market_price_violations(_markets(_bronze(spark, root)))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return quality.null_counts(_quotes(b), _markets(b), _gold(b))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return quality.quality_report(_quotes(b), _markets(b), _gold(b))


# --- landing ------------------------------------------------------------------------------

def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.triage_responses(_bronze(spark, root).landed)


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    return landing.quota_usage(_bronze(spark, root).landed)


def select_requested_markets(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return requests.select_requested_markets(b.odds, b.request_plan)


# --- loading and refresh ------------------------------------------------------------------
# Jobs that write tables do so under a fresh folder below the shared folder and
# return what they read back from it.

def _landed(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root).landed


def load_market_responses(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed market responses to a fresh bronze market table."""
    warehouse = new_work_dir(spark, "load-markets")
    load.load_market_responses(_landed(spark, root), warehouse)
    return load.loaded_markets(spark, warehouse)


def load_odds_responses(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed odds responses to a fresh bronze odds table."""
    warehouse = new_work_dir(spark, "load-odds")
    load.load_odds_responses(_landed(spark, root), warehouse)
    return load.loaded_odds(spark, warehouse)


def feed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the landed records of both feeds carry."""
    return fields.feed_fields(_landed(spark, root))


def load_every_field(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries into fresh bronze tables and list what undeclared fields hold there."""
    warehouse = new_work_dir(spark, "load-fields")
    responses = _bronze(spark, root).table(DELIVERIES)
    load.load_market_responses(responses, warehouse)
    load.load_odds_responses(responses, warehouse)
    b = _bronze(spark, warehouse)
    return fields.undeclared_values(b.markets, landing.MARKETS_SOURCE).unionByName(
        fields.undeclared_values(b.odds, landing.ODDS_SOURCE))


def replay_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled refresh, delivery by delivery, from an empty warehouse."""
    return load.replay_refreshes(spark, _bronze(spark, root).table(DELIVERIES), new_work_dir(spark, "replay"))


def refresh_touched_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and UTC day, the bronze rows a load of the landed responses adds."""
    return load.touched_dates(_landed(spark, root))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled refresh over ``root``'s history into a fresh warehouse folder."""
    warehouse = new_work_dir(spark, "refresh")
    return load.refresh_warehouse(spark, _landed(spark, root), warehouse, history=[root])


def ingest_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s landed responses into fresh bronze tables; summary per run."""
    warehouse = new_work_dir(spark, "ingest")
    ingest.ingest_landing(spark, table_path(root, LANDED), warehouse,
                          warehouse + "/_checkpoint")
    return ingest.streamed_runs(spark, warehouse)


def refresh_gold_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Gold over ``root``'s history, kept current by streaming its landed responses."""
    warehouse = new_work_dir(spark, "incremental")
    ingest.refresh_gold_incremental(spark, [root], table_path(root, LANDED), warehouse,
                                    warehouse + "/_checkpoint")
    return read_gold(spark, ingest.gold_path(warehouse))


def query_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC day in bronze, silver and gold, by ad hoc SQL over the layers."""
    return layers.query_layers(spark, _bronze(spark, root))
