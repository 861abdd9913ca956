"""Counting operators over clean events and raw events.

All counts are plain ``groupBy`` aggregations: Spark aggregates partially on
the map side before the shuffle, so a hot project or hour sends at most one row
per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import (
    DEFAULT_BOT_PATTERN,
    event_date,
    event_hour_start,
    event_leaves,
    event_time,
    hour_of_day,
    is_bot_email,
    owner_name,
    project_name,
    shard_hour_start,
)
from repopulse.operators.cleaning import (
    CLEAN_EVENTS_SQL,
    EVENTS_SQL,
    PROJECT_NAME_SQL,
    PUSH_EVENT,
    SURVIVES_SQL,
    UTC_DATE_SQL,
    UTC_HOUR_SQL,
    WATCH_EVENT,
    bot_flag,
    clean_events_with,
    drop_bot_pushes,
    filter_event_type,
)


def _rows():
    return F.count(F.lit(1))


def count_by_hour(clean: DataFrame) -> DataFrame:
    """(hour, total_events): clean rows per hour of day, NULL hour its own group."""
    return clean.groupBy("hour").agg(_rows().alias("total_events"))


def watch_count_by_project(clean: DataFrame, event_type: str = WATCH_EVENT) -> DataFrame:
    """(project_name, watch_events) for every project, NULL project included."""
    return filter_event_type(clean, event_type).groupBy("project_name").agg(_rows().alias("watch_events"))


def watch_count_by_project_hour(clean: DataFrame, event_type: str = WATCH_EVENT) -> DataFrame:
    """(project_name, hour, hourly_watch_events) for every non-empty cell."""
    return (
        filter_event_type(clean, event_type)
        .groupBy("project_name", "hour")
        .agg(_rows().alias("hourly_watch_events"))
    )


def count_by_project_hour(clean: DataFrame) -> DataFrame:
    """(project_name, hour, event_count) over all event types."""
    return clean.groupBy("project_name", "hour").agg(_rows().alias("event_count"))


def events_per_type_hour(clean: DataFrame) -> DataFrame:
    """(type, hour, events); types are compared exactly."""
    return clean.groupBy("type", "hour").agg(_rows().alias("events"))


def project_type_mix(clean: DataFrame) -> DataFrame:
    """(project_name, type, events, share): each type's share of a project's clean rows.

    The share's denominator is a window sum over the already aggregated
    (project, type) rows, so a hot project contributes one row per type to it.
    """
    counts = clean.groupBy("project_name", "type").agg(_rows().alias("events"))
    per_project = Window.partitionBy("project_name")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_project))


def events_per_day_hour(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """(event_date, hour, events): clean events per UTC date and hour, days not folded."""
    ts = event_time(event_leaves(events)["created_at"])
    clean = clean_events_with(events, event_date(ts).alias("event_date"), pattern=pattern)
    return clean.groupBy("event_date", "hour").agg(_rows().alias("events"))


def watchers_per_project(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """(project_name, watchers, watch_events): distinct watching actors beside raw watch counts."""
    clean = clean_events_with(events, event_leaves(events)["actor_id"].alias("actor_id"), pattern=pattern)
    return (
        filter_event_type(clean, WATCH_EVENT)
        .groupBy("project_name")
        .agg(F.count_distinct("actor_id").alias("watchers"), _rows().alias("watch_events"))
    )


def shared_project_names(events: DataFrame) -> DataFrame:
    """Project names used by two or more owners, which the project grouping merges.

    Aggregated in three steps of shrinking size (repository, then owner, then
    project) so that no step needs a distinct aggregate.
    """
    repo = event_leaves(events)["repo_name"]
    named = events.where(F.instr(repo, "/") > 0).select(
        repo.alias("repo_name"),
        owner_name(repo).alias("owner"),
        project_name(repo).alias("project_name"),
    )
    per_repo = named.groupBy("project_name", "owner", "repo_name").agg(_rows().alias("events"))
    per_owner = per_repo.groupBy("project_name", "owner").agg(
        _rows().alias("repositories"), F.sum("events").alias("events")
    )
    return (
        per_owner.groupBy("project_name")
        .agg(
            _rows().alias("owners"),
            F.sum("repositories").alias("repositories"),
            F.sum("events").alias("events"),
        )
        .where(F.col("owners") >= 2)
        .select("project_name", "owners", "repositories", "events")
    )


def bot_email_matches(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """(email, is_bot, commits) for every distinct non-NULL commit author email."""
    emails = events.select(F.explode(event_leaves(events)["commit_emails"]).alias("email"))
    return (
        emails.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(_rows().alias("commits"))
        .select("email", is_bot_email(F.col("email"), pattern).alias("is_bot"), "commits")
    )


def commit_counts_by_author(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """(email, commits, pushes, projects) over surviving pushes.

    Each push row is expanded once per distinct email it holds, carrying how many
    of its entries have that email; summing those gives commit entries, counting
    them gives pushes, and repeated push rows count each time.
    """
    leaves = event_leaves(events)
    pushes = drop_bot_pushes(events, pattern).where(leaves["type"] == PUSH_EVENT)
    per_push = pushes.select(
        project_name(leaves["repo_name"]).alias("project_name"),
        leaves["commit_emails"].alias("emails"),
    ).select(
        "project_name",
        "emails",
        F.explode(F.array_distinct("emails")).alias("email"),
    )
    per_push = per_push.select(
        "project_name",
        "email",
        F.size(F.filter("emails", lambda e: e.eqNullSafe(F.col("email")))).cast("long").alias("entries"),
    )
    return per_push.groupBy("email").agg(
        F.sum("entries").alias("commits"),
        _rows().alias("pushes"),
        F.count_distinct("project_name").alias("projects"),
    )


def bot_push_share_by_hour(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Per UTC hour of day: pushes, bot pushes, undecidable pushes and the removed share."""
    leaves = event_leaves(events)
    b = bot_flag(events, pattern)
    pushes = events.where(leaves["type"] == PUSH_EVENT).select(
        hour_of_day(event_time(leaves["created_at"])).alias("hour"),
        b.alias("b"),
    )
    return (
        pushes.groupBy("hour")
        .agg(
            _rows().alias("pushes"),
            F.count_if(F.col("b")).alias("bot_pushes"),
            F.count_if(F.col("b").isNull()).alias("undecidable"),
        )
        .withColumn("removed_share", (F.col("bot_pushes") + F.col("undecidable")) / F.col("pushes"))
    )


def late_event_lag(events: DataFrame) -> DataFrame:
    """(lag_hours, events): whole hours between an event's UTC hour and its shard's hour."""
    ts = event_time(event_leaves(events)["created_at"])
    lag_seconds = F.unix_seconds(shard_hour_start(F.col("shard_file"))) - F.unix_seconds(event_hour_start(ts))
    lag = F.floor(lag_seconds / 3600).cast("int")
    return events.groupBy(lag.alias("lag_hours")).agg(_rows().alias("events"))


# Logins of automated accounts end with this suffix.
BOT_LOGIN_SUFFIX = "[bot]"


def bot_actor_share_by_hour(events: DataFrame, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Per UTC hour of day: clean events, those by accounts whose login ends with '[bot]',
    and their share; automation that the commit-email filter lets through."""
    login = event_leaves(events)["actor_login"]
    clean = clean_events_with(events, login.endswith(BOT_LOGIN_SUFFIX).alias("bot_actor"), pattern=pattern)
    return (
        clean.groupBy("hour")
        .agg(_rows().alias("events"), F.count_if(F.col("bot_actor")).alias("bot_actor_events"))
        .withColumn("bot_actor_share", F.col("bot_actor_events") / F.col("events"))
    )


def select_shard_day(events: DataFrame, day: str) -> DataFrame:
    """Rows of the shard files of one archive day, selected by file name."""
    return events.where(F.col("shard_file").startswith(f"{day}-"))


__all__ = [
    "bot_email_matches",
    "bot_actor_share_by_hour",
    "bot_push_share_by_hour",
    "commit_counts_by_author",
    "count_by_hour",
    "count_by_project_hour",
    "events_per_day_hour",
    "select_shard_day",
    "events_per_type_hour",
    "late_event_lag",
    "project_type_mix",
    "shared_project_names",
    "watch_count_by_project",
    "watch_count_by_project_hour",
    "watchers_per_project",
]


# Equivalent SQL (DuckDB, over a view ``repo_events``) stating the same results.

_CLEAN = f"WITH clean AS ({CLEAN_EVENTS_SQL}) "
_KEPT = f"WITH kept AS (SELECT * FROM ({EVENTS_SQL}) e WHERE {SURVIVES_SQL}) "

WATCH_COUNT_BY_PROJECT_SQL = (
    _CLEAN + "SELECT project_name, count(*) AS watch_events FROM clean WHERE type = 'WatchEvent' GROUP BY project_name"
)
WATCH_COUNT_BY_PROJECT_HOUR_SQL = (
    _CLEAN + "SELECT project_name, hour, count(*) AS hourly_watch_events FROM clean "
    "WHERE type = 'WatchEvent' GROUP BY project_name, hour"
)
COUNT_BY_PROJECT_HOUR_SQL = (
    _CLEAN + "SELECT project_name, hour, count(*) AS event_count FROM clean GROUP BY project_name, hour"
)
EVENTS_PER_TYPE_HOUR_SQL = _CLEAN + "SELECT type, hour, count(*) AS events FROM clean GROUP BY type, hour"
PROJECT_TYPE_MIX_SQL = (
    _CLEAN + "SELECT project_name, type, count(*) AS events, "
    "CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY project_name) AS DOUBLE) AS share "
    "FROM clean GROUP BY project_name, type"
)
EVENTS_PER_DAY_HOUR_SQL = (
    _KEPT + f"SELECT {UTC_DATE_SQL} AS event_date, {UTC_HOUR_SQL} AS hour, count(*) AS events FROM kept GROUP BY 1, 2"
)
WATCHERS_PER_PROJECT_SQL = (
    _KEPT + f"SELECT {PROJECT_NAME_SQL} AS project_name, count(DISTINCT actor.id) AS watchers, count(*) AS watch_events "
    "FROM kept WHERE type = 'WatchEvent' GROUP BY 1"
)
SHARED_PROJECT_NAMES_SQL = (
    f"SELECT {PROJECT_NAME_SQL} AS project_name, count(DISTINCT split_part(repo.name, '/', 1)) AS owners, "
    "count(DISTINCT repo.name) AS repositories, count(*) AS events "
    "FROM repo_events WHERE strpos(repo.name, '/') > 0 GROUP BY 1 "
    "HAVING count(DISTINCT split_part(repo.name, '/', 1)) >= 2"
)
BOT_EMAIL_MATCHES_SQL = (
    "SELECT email, email LIKE '%bot@%' AS is_bot, count(*) AS commits FROM "
    "(SELECT unnest(payload.commits).author.email AS email FROM repo_events) x "
    "WHERE email IS NOT NULL GROUP BY email"
)
COMMIT_COUNTS_BY_AUTHOR_SQL = (
    _KEPT + ", pushes AS (SELECT row_number() OVER () AS push, "
    f"{PROJECT_NAME_SQL} AS project_name, payload.commits AS commits FROM kept WHERE type = 'PushEvent'), "
    "entries AS (SELECT push, project_name, unnest(commits) AS c FROM pushes) "
    "SELECT c.author.email AS email, count(*) AS commits, count(DISTINCT push) AS pushes, "
    "count(DISTINCT project_name) AS projects FROM entries GROUP BY 1"
)
BOT_PUSH_SHARE_BY_HOUR_SQL = (
    f"SELECT {UTC_HOUR_SQL} AS hour, count(*) AS pushes, count(*) FILTER (WHERE b) AS bot_pushes, "
    "count(*) FILTER (WHERE b IS NULL) AS undecidable, "
    "CAST(count(*) FILTER (WHERE b) + count(*) FILTER (WHERE b IS NULL) AS DOUBLE) / count(*) AS removed_share "
    f"FROM ({EVENTS_SQL}) e WHERE type = 'PushEvent' GROUP BY 1"
)
# Shard hour: the date and unpadded hour named by 'YYYY-MM-DD-H.json.gz'.
_SHARD_EPOCH_SQL = (
    r"(epoch(CAST(regexp_extract(shard_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$', 1) AS DATE)) + "
    r"3600 * CAST(regexp_extract(shard_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$', 2) AS INTEGER))"
)
LATE_EVENT_LAG_SQL = (
    f"SELECT CAST(floor(({_SHARD_EPOCH_SQL} - floor(epoch(ts) / 3600) * 3600) / 3600) AS INTEGER) AS lag_hours, "
    f"count(*) AS events FROM ({EVENTS_SQL}) e GROUP BY 1"
)
BOT_ACTOR_SHARE_BY_HOUR_SQL = (
    _KEPT + f"SELECT {UTC_HOUR_SQL} AS hour, count(*) AS events, "
    "count(*) FILTER (WHERE ends_with(actor.login, '[bot]')) AS bot_actor_events, "
    "CAST(count(*) FILTER (WHERE ends_with(actor.login, '[bot]')) AS DOUBLE) / count(*) AS bot_actor_share "
    "FROM kept GROUP BY 1"
)
