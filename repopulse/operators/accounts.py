"""How accounts work over time: sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import event_date, event_leaves, event_time
from repopulse.functions.rows import keep_where
from repopulse.operators.cleaning import EVENTS_SQL, PROJECT_NAME_SQL, SURVIVES_SQL, UTC_DATE_SQL, clean_events_with

SESSION_GAP_MINUTES = 30


def account_events(events: DataFrame) -> DataFrame:
    """(id, actor_id, project_name, at) of clean events with a known account and time."""
    leaves = event_leaves(events)
    clean = clean_events_with(events, F.col("id"), leaves["actor_id"].alias("actor_id"), event_time(leaves["created_at"]).alias("at"))
    # A plain filter on the time would parse it twice.
    return keep_where(
        clean.select("id", "actor_id", "project_name", "at"), F.col("actor_id").isNotNull() & F.col("at").isNotNull()
    )


def actor_sessions(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Each account's working sessions: (actor_id, session_start, session_end, events, projects).

    A session ends where more than ``gap_minutes`` pass without an event of the account; exactly
    that long does not end it. ``events`` counts distinct event ids, ``projects`` distinct named ones.

    Time is cut into slots one gap long, so that events in one slot always share a session. Only the
    first and last time of each slot is ordered per account, at most one row per gap however busy the
    account is. Its events then find their session through their slot, spread over tasks.
    """
    gap = int(gap_minutes * 60_000_000)
    micros = F.unix_micros("at")
    rows = account_events(events).select(
        "actor_id", F.floor(micros / F.lit(gap)).alias("slot"), micros.alias("micros"), "id", "project_name"
    )
    by_account = Window.partitionBy("actor_id").orderBy("slot")
    slots = rows.groupBy("actor_id", "slot").agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_account) > gap, F.lit(True))
    started = slots.withColumn("begun", F.when(begins, F.col("first")))
    placed = started.withColumn("start", F.last("begun", ignorenulls=True).over(by_account))
    ends = placed.groupBy("actor_id", "start").agg(F.max("last").alias("end"))

    named = rows.join(placed.select("actor_id", "slot", "start"), ["actor_id", "slot"])
    counts = named.groupBy("actor_id", "start").agg(
        F.count_distinct("id").alias("events"), F.count_distinct("project_name").alias("projects")
    )
    return counts.join(ends, ["actor_id", "start"]).select(
        "actor_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "events",
        "projects",
    )


def actor_retention(events: DataFrame) -> DataFrame:
    """How many accounts first seen on a day come back: (first_date, days_later, accounts, active, retention).

    An account has one row per day it was active, which bounds the window that finds its first.
    Days on which none of a day's newcomers was active have no row.
    """
    days = account_events(events).select("actor_id", event_date(F.col("at")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("actor_id"))
    counts = (
        days.select(first.alias("first_date"), "day")
        .groupBy("first_date", F.date_diff("day", "first_date").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # All of a day's newcomers were active on that day itself.
    accounts = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(Window.partitionBy("first_date"))
    return counts.select(
        "first_date", "days_later", accounts.alias("accounts"), "active", (F.col("active") / accounts).alias("retention")
    )


# Equivalent SQL (DuckDB, over a view ``repo_events``).

_ACCOUNT_EVENTS = (
    f"SELECT id, actor.id AS actor_id, {PROJECT_NAME_SQL} AS project_name, make_timestamp(epoch_us(ts)) AS event_at, "
    f"{UTC_DATE_SQL} AS day FROM ({EVENTS_SQL}) e WHERE {SURVIVES_SQL} AND actor.id IS NOT NULL AND ts IS NOT NULL"
)
ACTOR_SESSIONS_SQL = (
    f"WITH rows AS ({_ACCOUNT_EVENTS}), "
    "marked AS (SELECT *, CASE WHEN event_at - lag(event_at) OVER w <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS begins "
    "FROM rows WINDOW w AS (PARTITION BY actor_id ORDER BY event_at)), "
    "numbered AS (SELECT *, sum(begins) OVER (PARTITION BY actor_id ORDER BY event_at RANGE UNBOUNDED PRECEDING) AS session FROM marked) "
    "SELECT actor_id, min(event_at) AS session_start, max(event_at) AS session_end, count(DISTINCT id) AS events, "
    "count(DISTINCT project_name) AS projects FROM numbered GROUP BY actor_id, session"
)
ACTOR_RETENTION_SQL = (
    f"WITH days AS (SELECT DISTINCT actor_id, day FROM ({_ACCOUNT_EVENTS}) r), "
    "firsts AS (SELECT actor_id, min(day) AS first_date FROM days GROUP BY actor_id), "
    "sizes AS (SELECT first_date, count(*) AS accounts FROM firsts GROUP BY first_date) "
    "SELECT first_date, CAST(day - first_date AS INTEGER) AS days_later, accounts, count(*) AS active, "
    "count(*) / accounts AS retention FROM days JOIN firsts USING (actor_id) JOIN sizes USING (first_date) "
    "GROUP BY first_date, days_later, accounts"
)
