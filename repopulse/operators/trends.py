"""Hourly time series per project: forecasts and anomalies.

Both work on clean events counted per project and UTC hour (the real time
series, days not folded). Per-project statistics are plain aggregations and
per-project windows over those hourly counts, whose size per project is bounded
by the number of hours covered, not by the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import event_hour_start, event_leaves, event_time, hour_of_day
from repopulse.functions.times import shard_hour_start
from repopulse.functions.rows import keep_where
from repopulse.operators.cleaning import clean_events_with

HOURS_PER_DAY = 24


def project_hourly_series(events: DataFrame) -> DataFrame:
    """(project_name, event_hour timestamp, events) for named projects and parsable times."""
    ts = event_time(event_leaves(events)["created_at"])
    clean = clean_events_with(events, event_hour_start(ts).alias("event_hour"))
    counts = clean.groupBy("project_name", "event_hour").agg(F.count(F.lit(1)).alias("events"))
    # NULL keys are dropped after the aggregation: an earlier filter would make
    # Spark parse every event's time twice.
    return keep_where(counts, F.col("project_name").isNotNull() & F.col("event_hour").isNotNull())


def arrived_series(events: DataFrame) -> DataFrame:
    """``project_hourly_series`` without hours later than any shard that arrived: their events
    were stamped by a wrong clock."""
    arrived = events.agg(F.max(shard_hour_start(F.col("shard_file")))).scalar()
    return project_hourly_series(events).where(F.col("event_hour") <= arrived)


def hourly_volume_forecast(events: DataFrame, horizon: int = 24, history_days: int = 7) -> DataFrame:
    """Forecast each project's events for the ``horizon`` hours after the series ends.

    Seasonal average: the forecast for an hour is the mean count at that hour of
    day over the last ``history_days`` days of the series (hours without events
    count as zero). The series ends with the latest event hour, a scalar subquery.
    Columns: project_name, forecast_hour, hour, forecast_events.
    """
    series = arrived_series(events)
    end = series.agg(F.max("event_hour")).scalar()
    start = end - F.expr(f"INTERVAL {history_days * HOURS_PER_DAY - 1} HOURS")
    recent = series.where(F.col("event_hour").between(start, end))
    hour = hour_of_day(F.col("event_hour"))
    profile = recent.groupBy("project_name").agg(
        F.array(*[F.sum(F.when(hour == h, F.col("events")).otherwise(0)) for h in range(HOURS_PER_DAY)]).alias("by_hour")
    )
    steps = profile.select("project_name", "by_hour", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    forecast_hour = F.timestamp_seconds(F.unix_seconds(end) + F.col("step") * 3600)
    return steps.select(
        "project_name",
        forecast_hour.alias("forecast_hour"),
        hour_of_day(forecast_hour).alias("hour"),
        (F.get(F.col("by_hour"), hour_of_day(forecast_hour)) / F.lit(float(history_days))).alias("forecast_events"),
    )


def project_activity_anomalies(events: DataFrame, threshold: float = 3.0, min_events: int = 5) -> DataFrame:
    """Project-hours whose volume departs sharply from the project's usual hourly level.

    A project's level and spread are the mean and standard deviation of its
    hourly counts over every hour from its first to its last active hour, zeros
    included. An hour is flagged when it has at least ``min_events`` events and
    its z-score is at least ``threshold``. A project whose hours are all alike, or
    that was active in one hour only, has no spread and nothing to flag. Columns:
    project_name, event_hour, events, expected_events, z_score.
    """
    series = arrived_series(events)
    per_project = Window.partitionBy("project_name")
    span_hours = (
        (F.unix_seconds(F.max("event_hour").over(per_project)) - F.unix_seconds(F.min("event_hour").over(per_project)))
        / 3600
        + 1
    )
    stats = series.select(
        "*",
        span_hours.alias("span"),
        F.sum("events").over(per_project).alias("total"),
        F.sum(F.col("events") * F.col("events")).over(per_project).alias("total_sq"),
    )
    mean = F.col("total") / F.col("span")
    std = F.sqrt(F.greatest(F.col("total_sq") / F.col("span") - mean * mean, F.lit(0.0)))
    scored = stats.select(
        "project_name",
        "event_hour",
        "events",
        mean.alias("expected_events"),
        F.try_divide(F.col("events") - mean, std).alias("z_score"),
    )
    return scored.where((F.col("events") >= min_events) & (F.col("z_score") >= threshold))
