"""Batch jobs over a folder of landed tables.

Each job takes a session and the folder holding the Parquet tables and returns
a lazy DataFrame; nothing is collected. They are the entry points a scheduler
calls, one per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import cleaning, counts, ranking
from repopulse.operators.dedupe import dedupe_events as _dedupe_events
from repopulse.plans import dashboard
from repopulse.session import use_utc
from repopulse.sources.tables import repo_events

DEFAULT_DAY = "2024-01-08"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_events(use_utc(spark), tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_events(_events(spark, tables_dir))


# Row-level views of the events.


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every surviving event as (type, project_name, hour): the input of the dashboard."""
    return _clean(spark, tables_dir)


def summarize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event as (type, project_name, hour) before the bot filter, to compare with the clean rows."""
    return cleaning.summarize_events(_events(spark, tables_dir))


def drop_bot_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving events with all their fields, flat, for inspecting what the bot filter keeps."""
    return cleaning.drop_bot_pushes_flat(_events(spark, tables_dir))


def filter_event_type(spark: SparkSession, tables_dir: str, event_type: str = cleaning.WATCH_EVENT) -> DataFrame:
    """Clean rows of one event type (exact match), watch events by default."""
    return cleaning.filter_event_type(_clean(spark, tables_dir), event_type)


def project_name_of_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's repository name and the project name the dashboard groups by."""
    return cleaning.project_name_of_repo(_events(spark, tables_dir))


def event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's parsed creation time and UTC hour; bad times are NULL, never errors."""
    return cleaning.event_hour(_events(spark, tables_dir))


def bot_commit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's commit count and three-valued bot flag, to audit the filter row by row."""
    return cleaning.bot_commit_flags(_events(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy per event id, from the earliest shard, removing repeats and re-archived copies."""
    return _dedupe_events(_events(spark, tables_dir))


# Dashboard results.


def events_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per hour of day, days folded together: the activity chart."""
    return dashboard.events_per_hour(_clean(spark, tables_dir))


def top_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-watched projects: the top-watched bar chart."""
    return dashboard.top_watched(_clean(spark, tables_dir))


def top_watched_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and hour maps of the 20 most-watched named projects: the heatmap's input."""
    return dashboard.top_watched_hourly(_clean(spark, tables_dir))


def top_projects_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's top-10 projects by events, ties kept: the hourly leaderboards."""
    return dashboard.top_projects_by_hour(_clean(spark, tables_dir))


def hourly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's volume beside its leaderboard, as the activity chart shows them."""
    return dashboard.hourly_overview(_clean(spark, tables_dir))


def watch_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled, scaled and coloured cells of the first 10 of the 20 most-watched projects."""
    return dashboard.watch_heatmap(_clean(spark, tables_dir))


def events_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly counts packed as one named chart series of (x, y) points."""
    return dashboard.events_series(_clean(spark, tables_dir))


def top_watched_view(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The top-watched bar chart's rows: a numbered prefix of the ranking."""
    return dashboard.top_watched_view(_clean(spark, tables_dir), n)


def events_per_hour_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly volume over one archive day's shard files, chosen by file name."""
    return dashboard.events_per_hour(_clean_day(spark, tables_dir, day))


def _clean_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """Clean events of the shard files of one archive day, chosen by file name."""
    return cleaning.clean_events(counts.select_shard_day(_events(spark, tables_dir), day))


def top_projects_by_hour_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly top-10 leaderboards over one archive day's shard files, chosen by file name."""
    return dashboard.top_projects_by_hour(_clean_day(spark, tables_dir, day))


def top_watched_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The most-watched projects over the shards of one archive day."""
    return dashboard.top_watched(_clean_day(spark, tables_dir, day))


def top_watched_hourly_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Totals and hour maps of the most-watched named projects over one archive day's shards."""
    return dashboard.top_watched_hourly(_clean_day(spark, tables_dir, day))


def hourly_overview_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly volume beside hourly leaderboards over one archive day's shards."""
    return dashboard.hourly_overview(_clean_day(spark, tables_dir, day))


def watch_heatmap_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Heatmap cells of the most-watched projects over one archive day's shards."""
    return dashboard.watch_heatmap(_clean_day(spark, tables_dir, day))


# Building blocks of the dashboard, exposed as tables.


def watch_count_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch events of every project, not only the top ones."""
    return counts.watch_count_by_project(_clean(spark, tables_dir))


def watch_count_by_project_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch events per project and hour of day."""
    return counts.watch_count_by_project_hour(_clean(spark, tables_dir))


def count_by_project_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events of all types per project and hour of day."""
    return counts.count_by_project_hour(_clean(spark, tables_dir))


def project_hour_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named watched project's total and sparse hour map."""
    return dashboard.project_hour_maps(_clean(spark, tables_dir))


def max_watch_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest hourly watch count among the top projects: the heatmap's scale."""
    return dashboard.max_watch_cell(_clean(spark, tables_dir))


def watch_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top projects' watch counts as a wide matrix with one column per hour."""
    return dashboard.watch_hour_pivot(_clean(spark, tables_dir))


def rank_projects_in_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project's competition rank within its hour."""
    return ranking.rank_projects_in_hour(counts.count_by_project_hour(_clean(spark, tables_dir)))


def top_k_in_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Long form of the hourly leaderboards: rows ranked within k, with their rank."""
    return dashboard.top_projects_by_hour_long(_clean(spark, tables_dir), k)


def watch_cells_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named project's hourly watch cells beside its total, sorted for nesting."""
    return dashboard.watch_cells_with_totals(_clean(spark, tables_dir))


def top_watched_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly watch cells of the top projects, in ranking order."""
    return dashboard.top_watched_cells(_clean(spark, tables_dir))


def dense_watch_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled project-by-hour watch grid, 24 cells per named watched project."""
    return dashboard.dense_watch_grid(_clean(spark, tables_dir))


def watch_cell_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense grid scaled against its largest cell and coloured."""
    return dashboard.watch_cell_colors(_clean(spark, tables_dir))


# Profiles and audits of the activity.


def events_per_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per UTC date and hour: the real time series, days not folded."""
    return counts.events_per_day_hour(_events(spark, tables_dir))


def events_per_type_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per event type and hour of day."""
    return counts.events_per_type_hour(_clean(spark, tables_dir))


def bot_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events the bot filter keeps, drops as bot pushes and drops as undecidable."""
    return cleaning.bot_filter_audit(_events(spark, tables_dir))


def bot_email_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct commit author email and whether the bot pattern matches it."""
    return counts.bot_email_matches(_events(spark, tables_dir))


def bot_push_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: pushes and the share the filter removes as bot or undecidable."""
    return counts.bot_push_share_by_hour(_events(spark, tables_dir))


def shared_project_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project names used by several owners, which the dashboard merges."""
    return counts.shared_project_names(_events(spark, tables_dir))


def watch_leaders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-watched projects of each UTC day."""
    return ranking.watch_leaders_by_day(_events(spark, tables_dir))


def leader_hours_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each project is on the hourly leaderboards, and its best rank."""
    return ranking.leader_hours_per_project(dashboard.top_projects_by_hour_long(_clean(spark, tables_dir), 10))


def commit_counts_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit activity per author email over the pushes that survive the filter."""
    return counts.commit_counts_by_author(_events(spark, tables_dir))


def watchers_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct watching actors beside raw watch counts: reach against repeat activity."""
    return counts.watchers_per_project(_events(spark, tables_dir))


def project_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts and shares per project and event type."""
    return counts.project_type_mix(_clean(spark, tables_dir))


def late_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by hours between an event and the shard holding it: how late data lands."""
    return counts.late_event_lag(_events(spark, tables_dir))


def top_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 accounts with the most clean events."""
    return ranking.top_active_actors(_events(spark, tables_dir))


def bot_actor_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the share of clean events by '[bot]' accounts that the email filter lets through."""
    return counts.bot_actor_share_by_hour(_events(spark, tables_dir))
