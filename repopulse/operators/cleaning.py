"""Cleaning: the bot-push filter and the (type, project_name, hour) summary.

Every dashboard result is computed from ``clean_events``: archived events with
pushes by automated authors removed, each reduced to its type, project name and
UTC hour of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import (
    DEFAULT_BOT_PATTERN,
    event_leaves,
    event_time,
    flatten_event,
    has_bot_commit,
    hour_of_day,
    project_name,
)

PUSH_EVENT = "PushEvent"
WATCH_EVENT = "WatchEvent"


def bot_flag(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> Column:
    """B: whether the event's commit list shows an automated author (true, false or NULL)."""
    return has_bot_commit(event_leaves(events)["commit_emails"], pattern)


def survives_bot_filter(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> Column:
    """NOT (type = 'PushEvent' AND B), in three-valued logic.

    ``where`` keeps a row only when this is TRUE, so a push whose authors
    cannot be decided (B NULL) is dropped, and a NULL type survives only when B
    is false. The type is compared exactly: 'pushevent' is not a push.
    """
    is_push = event_leaves(events)["type"] == PUSH_EVENT
    return ~(is_push & bot_flag(events, pattern))


def summary_columns(events: DataFrame) -> list[Column]:
    leaves = event_leaves(events)
    return [
        leaves["type"].alias("type"),
        project_name(leaves["repo_name"]).alias("project_name"),
        hour_of_day(event_time(leaves["created_at"])).alias("hour"),
    ]


def summarize_events(events: DataFrame) -> DataFrame:
    """Every event as (type, project_name, hour), without filtering."""
    return events.select(*summary_columns(events))


def drop_bot_pushes(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Events that survive the bot-push filter, with all their columns unchanged."""
    return events.where(survives_bot_filter(events, pattern))


def clean_events(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Surviving events as (type string, project_name string, hour int); repeats kept."""
    return summarize_events(drop_bot_pushes(events, pattern))


def clean_events_with(events: DataFrame, *extra: Column, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """``clean_events`` plus extra columns computed from the raw event."""
    kept = drop_bot_pushes(events, pattern)
    return kept.select(*summary_columns(kept), *extra)


def filter_event_type(clean: DataFrame, event_type: str = WATCH_EVENT) -> DataFrame:
    """Clean rows of one event type, compared exactly (no trimming or case folding)."""
    return clean.where(F.col("type") == event_type)


def drop_bot_pushes_flat(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Surviving events in the flat layout, with their shard file."""
    return flatten_event(drop_bot_pushes(events, pattern), "shard_file")


def event_hour(events: DataFrame) -> DataFrame:
    """Each event's parsed creation instant and its UTC hour of day."""
    leaves = event_leaves(events)
    ts = event_time(leaves["created_at"])
    return events.select(
        F.col("id"),
        leaves["created_at"].alias("created_at"),
        ts.alias("event_time"),
        hour_of_day(ts).alias("hour"),
    )


def project_name_of_repo(events: DataFrame) -> DataFrame:
    """Each event's repository name and the project name derived from it."""
    repo = event_leaves(events)["repo_name"]
    return events.select(F.col("id"), repo.alias("repo_name"), project_name(repo).alias("project_name"))


def bot_commit_flags(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Each event with its commit count and B (true, false or NULL)."""
    commits = event_leaves(events)["commits"]
    return events.select(
        F.col("id"),
        F.col("type"),
        F.when(commits.isNotNull(), F.size(commits)).alias("commits"),
        bot_flag(events, pattern).alias("has_bot_commit"),
    )


def bot_filter_audit(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Counts of events kept, dropped as bot pushes and dropped as undecidable."""
    b = bot_flag(events, pattern)
    reason = (
        F.when(F.coalesce(survives_bot_filter(events, pattern), F.lit(False)), F.lit("kept"))
        .when(b, F.lit("bot"))
        .otherwise(F.lit("undecidable"))
    )
    return events.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("events"))


# Equivalent SQL (DuckDB, over a view ``repo_events``) stating the same results;
# the tests compare the operators with it. The fragments are shared by the
# equivalent SQL of the other operators.

# Event time: ISO-8601 instants only, NULL for any other text.
EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') "
    r"THEN TRY_CAST(created_at AS TIMESTAMPTZ) END"
)
# B, spelled out: NULL list -> NULL; a match -> true; else a NULL email -> NULL; else false.
BOT_FLAG_SQL = (
    "CASE WHEN payload.commits IS NULL THEN NULL "
    "WHEN len(list_filter(payload.commits, lambda c: c.author.email LIKE '%bot@%')) > 0 THEN TRUE "
    "WHEN len(list_filter(payload.commits, lambda c: c.author.email IS NULL)) > 0 THEN NULL "
    "ELSE FALSE END"
)
PROJECT_NAME_SQL = "string_split(repo.name, '/')[2]"
UTC_HOUR_SQL = "CAST(((floor(epoch(ts) / 3600))::BIGINT % 24 + 24) % 24 AS INTEGER)"
UTC_DATE_SQL = "CAST(make_timestamp(epoch_us(ts)) AS DATE)"
EVENTS_SQL = f"SELECT *, {EVENT_TIME_SQL} AS ts, {BOT_FLAG_SQL} AS b FROM repo_events"
SURVIVES_SQL = "NOT (type = 'PushEvent' AND b)"

SUMMARIZE_EVENTS_SQL = f"SELECT type, {PROJECT_NAME_SQL} AS project_name, {UTC_HOUR_SQL} AS hour FROM ({EVENTS_SQL}) e"
CLEAN_EVENTS_SQL = f"{SUMMARIZE_EVENTS_SQL} WHERE {SURVIVES_SQL}"
FILTER_EVENT_TYPE_SQL = f"SELECT * FROM ({CLEAN_EVENTS_SQL}) c WHERE type = 'WatchEvent'"
PROJECT_NAME_OF_REPO_SQL = f"SELECT id, repo.name AS repo_name, {PROJECT_NAME_SQL} AS project_name FROM repo_events"
EVENT_HOUR_SQL = (
    f"SELECT id, created_at, make_timestamp(epoch_us(ts)) AS event_time, {UTC_HOUR_SQL} AS hour FROM ({EVENTS_SQL}) e"
)
BOT_COMMIT_FLAGS_SQL = (
    f"SELECT id, type, CAST(len(payload.commits) AS INTEGER) AS commits, b AS has_bot_commit FROM ({EVENTS_SQL}) e"
)
BOT_FILTER_AUDIT_SQL = (
    f"SELECT CASE WHEN COALESCE({SURVIVES_SQL}, FALSE) THEN 'kept' WHEN b THEN 'bot' ELSE 'undecidable' END AS reason, "
    f"count(*) AS events FROM ({EVENTS_SQL}) e GROUP BY 1"
)
