"""Ranking and top-k operators.

Ranks within an hour come from a histogram of count values rather than from a
window over every project of the hour: the number of hours is fixed (24 plus
NULL), so a window partitioned by hour would put a whole hour in one task.
Per-day top-n uses ``row_number()`` compared with a literal, which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import DEFAULT_BOT_PATTERN, event_date, event_leaves, event_time
from repopulse.functions.rows import keep_where
from repopulse.operators.cleaning import (
    EVENTS_SQL,
    PROJECT_NAME_SQL,
    SURVIVES_SQL,
    UTC_DATE_SQL,
    WATCH_EVENT,
    clean_events_with,
    filter_event_type,
)
from repopulse.operators.counts import COUNT_BY_PROJECT_HOUR_SQL


def _count_ranks(counts: DataFrame) -> DataFrame:
    """(rank_hour, rank_count, rank): the competition rank of every count value of an hour.

    A project's rank is 1 plus the number of projects of its hour with a larger
    count, which depends on its count only, so ranks come from a histogram of
    (hour, event_count) -> projects with a running sum in count order. The
    histogram has one row per distinct count value of an hour, so its window
    runs over a few thousand rows at most, never over every project of an hour.
    """
    histogram = counts.groupBy("hour", "event_count").agg(F.count(F.lit(1)).alias("projects"))
    larger = Window.partitionBy("hour").orderBy(F.col("event_count").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return histogram.select(
        F.col("hour").alias("rank_hour"),
        F.col("event_count").alias("rank_count"),
        (F.coalesce(F.sum("projects").over(larger), F.lit(0)) + 1).cast("int").alias("rank"),
    )


def _same_count_group() -> Column:
    return F.col("hour").eqNullSafe(F.col("rank_hour")) & (F.col("event_count") == F.col("rank_count"))


def rank_projects_in_hour(counts: DataFrame) -> DataFrame:
    """(hour, project_name, event_count, rank) with competition ranking: ties share a rank
    and the next rank skips. The NULL hour is one group.

    The count ranks are joined back on (hour, event_count), so the
    per-project rows stay spread over all tasks.
    """
    return counts.join(_count_ranks(counts), _same_count_group()).select(
        "hour", "project_name", "event_count", "rank"
    )


def top_k_in_hour(counts: DataFrame, k: int = 10) -> DataFrame:
    """Rows ranked within the top ``k`` of their hour; ties at the boundary are all kept.

    At most k distinct count values of an hour rank within k, so the qualifying
    (hour, count) pairs are at most 25 * k rows (hours of the day plus NULL);
    they are broadcast and the counts are filtered by a map-side join.
    """
    qualifying = _count_ranks(counts).where(F.col("rank") <= F.lit(k))
    return counts.join(F.broadcast(qualifying), _same_count_group()).select(
        "hour", "project_name", "event_count", "rank"
    )


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Global top-n with a hard cut. ``orderBy`` next to ``limit`` plans as
    ``TakeOrderedAndProject``: every task keeps its own n best rows."""
    return df.orderBy(*order).limit(n)


def top_active_actors(events: DataFrame, n: int = 20, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """(actor_login, events): the n accounts with the most clean events.

    The NULL login (events without an actor) is a group of its own; ties at
    the cut are broken by login, NULL first.
    """
    clean = clean_events_with(events, event_leaves(events)["actor_login"].alias("actor_login"), pattern=pattern)
    per_actor = clean.groupBy("actor_login").agg(F.count(F.lit(1)).alias("events"))
    return top_n(per_actor, n, F.col("events").desc(), F.col("actor_login").asc_nulls_first())


def leader_hours_per_project(top_k: DataFrame) -> DataFrame:
    """(project_name, hours_in_top, best_rank, events_in_top) over the non-NULL hours of
    the long-form hourly leaderboards.

    The NULL hour is left out inside the aggregates rather than by a filter: a
    filter would be pushed into only one of the two branches that read the
    (project, hour) counts, and they could no longer share one shuffle.
    """
    in_hour = F.col("hour").isNotNull()
    return (
        top_k.groupBy("project_name")
        .agg(
            F.count_if(in_hour).alias("hours_in_top"),
            F.min(F.when(in_hour, F.col("rank"))).alias("best_rank"),
            F.sum(F.when(in_hour, F.col("event_count"))).alias("events_in_top"),
        )
        .where(F.col("hours_in_top") > 0)
    )


def watch_leaders_by_day(events: DataFrame, n: int = 20, pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """(event_date, place, project_name, watch_events): each UTC day's n most-watched projects.

    Ties at the cut are broken by name, one of the allowed answers.
    """
    ts = event_time(event_leaves(events)["created_at"])
    clean = clean_events_with(events, event_date(ts).alias("event_date"), pattern=pattern)
    counts = (
        filter_event_type(clean, WATCH_EVENT)
        .groupBy("event_date", "project_name")
        .agg(F.count(F.lit(1)).alias("watch_events"))
    )
    by_day = Window.partitionBy("event_date").orderBy(
        F.col("watch_events").desc(), F.col("project_name").asc_nulls_first()
    )
    leaders = counts.select(
        "event_date", F.row_number().over(by_day).alias("place"), "project_name", "watch_events"
    ).where(F.col("place") <= F.lit(n))
    # Events whose time does not parse form a NULL date, dropped only now: an
    # earlier filter would make Spark parse every event's time twice.
    return keep_where(leaders, F.col("event_date").isNotNull())


# Equivalent SQL (DuckDB, over a view ``repo_events``) stating the same results.

RANK_PROJECTS_IN_HOUR_SQL = (
    f"SELECT hour, project_name, event_count, "
    f"CAST(rank() OVER (PARTITION BY hour ORDER BY event_count DESC) AS INTEGER) AS rank "
    f"FROM ({COUNT_BY_PROJECT_HOUR_SQL}) c"
)
TOP_K_IN_HOUR_SQL = f"SELECT * FROM ({RANK_PROJECTS_IN_HOUR_SQL}) r WHERE rank <= 10"
LEADER_HOURS_PER_PROJECT_SQL = (
    "SELECT project_name, count(*) AS hours_in_top, min(rank) AS best_rank, "
    f"CAST(sum(event_count) AS BIGINT) AS events_in_top FROM ({TOP_K_IN_HOUR_SQL}) t "
    "WHERE hour IS NOT NULL GROUP BY project_name"
)
WATCH_LEADERS_BY_DAY_SQL = (
    f"WITH counts AS (SELECT {UTC_DATE_SQL} AS event_date, {PROJECT_NAME_SQL} AS project_name, count(*) AS watch_events "
    f"FROM ({EVENTS_SQL}) e WHERE {SURVIVES_SQL} AND type = 'WatchEvent' AND ts IS NOT NULL GROUP BY 1, 2), "
    "ranked AS (SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date "
    "ORDER BY watch_events DESC, project_name ASC NULLS FIRST) AS INTEGER) AS place, "
    "project_name, watch_events FROM counts) "
    "SELECT * FROM ranked WHERE place <= 20"
)
TOP_ACTIVE_ACTORS_SQL = (
    f"SELECT actor.login AS actor_login, count(*) AS events FROM ({EVENTS_SQL}) e WHERE {SURVIVES_SQL} "
    "GROUP BY 1 ORDER BY events DESC, actor_login ASC NULLS FIRST LIMIT 20"
)
