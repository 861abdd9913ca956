"""Jobs for approximate counts, learned and graph analyses, trends and result sinks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import (
    accounts,
    approx,
    bot_authors,
    cleaning,
    components,
    counts,
    recommendations,
    repositories,
    trends,
)
from repopulse.session import checkpoint_root, new_work_dir, use_utc
from repopulse.sources import results
from repopulse.sources.tables import AUTHOR_LABELS, read_table, repo_events

LOG = logging.getLogger(__name__)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_events(use_utc(spark), tables_dir)


def approx_events_per_hour_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Hour-of-day profile estimated from a Bernoulli sample of the events."""
    return approx.approx_events_per_hour_sampled(_events(spark, tables_dir), fraction)


def approx_hourly_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: projects and approximate p50, p90, p99 of events per project."""
    clean = cleaning.clean_events(_events(spark, tables_dir))
    return approx.approx_hourly_count_quantiles(counts.count_by_project_hour(clean))


def approx_top_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-watched projects from a one-pass frequent-items sketch."""
    return approx.approx_top_watched(cleaning.clean_events(_events(spark, tables_dir)))


def approx_watchers_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct watchers per project, with exact watch counts."""
    return approx.approx_watchers_per_project(_events(spark, tables_dir))


def bot_author_model(spark: SparkSession, tables_dir: str) -> bot_authors.ClassifierResult:
    """Train the bot-author classifier; the result carries held-out predictions."""
    checkpoint_root(spark)
    labels = read_table(use_utc(spark), tables_dir, AUTHOR_LABELS)
    return bot_authors.bot_author_classifier(_events(spark, tables_dir), labels)


def bot_author_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot scores of every commit author email; reports how well held-out emails are told apart."""
    model = bot_author_model(spark, tables_dir)
    LOG.warning(
        "bot-author classifier: balanced accuracy on held-out emails %s, without up to %.0f%% doubtful verdicts %s; by (verdict, prediction): %s",
        model.balanced_accuracy(), 100 * bot_authors.DOUBTFUL_SHARE, model.balanced_accuracy(bot_authors.DOUBTFUL_SHARE), model.confusion(),
    )
    return model.scores


def actor_project_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project communities; each round is stored under the checkpoint root."""
    checkpoint_root(spark)
    return components.actor_project_components(_events(spark, tables_dir))


def actor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working sessions of every account, ended by 30 minutes without activity."""
    return accounts.actor_sessions(_events(spark, tables_dir))


def actor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the accounts first seen on a day are active again on each later day."""
    return accounts.actor_retention(_events(spark, tables_dir))


def project_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten projects for every watching account to watch next; reports how often hidden watches are found."""
    checkpoint_root(spark)
    found = recommendations.recommend_projects(_events(spark, tables_dir))
    LOG.warning(
        "project recommendations: of %d hidden watches %d recommended, %d by the most-watched projects alone (link weight %s)",
        found.hidden, found.hits, found.popular_hits, found.link_weight,
    )
    return found.rows


def repository_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest commit authors who together made at least half of each repository's commits."""
    return repositories.repository_bus_factor(_events(spark, tables_dir))


def watcher_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many watchers of each repository later fork it, report issues or push, and how soon."""
    return repositories.watcher_followups(_events(spark, tables_dir))


def hourly_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 24 hours of events per project: seasonal average over the last 7 days."""
    return trends.hourly_volume_forecast(_events(spark, tables_dir))


def project_activity_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project-hours whose volume is 3 or more standard deviations above the project's level."""
    return trends.project_activity_anomalies(_events(spark, tables_dir))


def refresh_dashboard_results(
    spark: SparkSession, tables_dir: str, store: str | None = None, refresh: bool = False
) -> DataFrame:
    """Store the six dashboard results (reusing stored ones unless ``refresh``).

    Without ``store`` the results go to a new folder under the session's
    checkpoint directory.
    """
    store = store or new_work_dir(spark, "dashboard")
    checkpoint_root(spark)
    clean = cleaning.clean_events(_events(spark, tables_dir))
    return results.store_results(spark, clean, store, refresh)


def export_results_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the four service results as JSON lines and return the written records."""
    out = out or new_work_dir(spark, "export")
    checkpoint_root(spark)
    clean = cleaning.clean_events(_events(spark, tables_dir))
    return results.export_json(spark, clean, out)
