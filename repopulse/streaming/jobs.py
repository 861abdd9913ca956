"""Structured Streaming counterparts of the batch results.

Events arrive as files (Parquet files of parsed events, or raw shard files) in
a folder. Cleaning is the batch code itself: the same column expressions run
on a streaming DataFrame. Aggregations keep their totals in the checkpointed
state store and publish updated groups through :mod:`repopulse.streaming.upserts`.
Late rows update their groups: no watermark is set unless ``lateness`` is
given, in which case state older than the watermark is dropped and later rows
for it are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions import event_leaves, event_time
from repopulse.operators.cleaning import (
    EVENTS_SQL,
    PUSH_EVENT,
    SURVIVES_SQL,
    bot_flag,
    clean_events,
    clean_events_with,
    filter_event_type,
)
from repopulse.schema import EVENT_DDL
from repopulse.sources.shards import landed_events, parse_lines
from repopulse.streaming.upserts import read_latest, start_upserts

EVENT_FILE_DDL = f"{EVENT_DDL}, shard_file STRING"


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed events (nested schema plus shard_file) arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(EVENT_FILE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def shard_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of shard files arriving under ``path`` (a folder or glob), with their file name."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(path)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("shard_file"))


def _with_watermark(df: DataFrame, column: str, lateness: str | None) -> DataFrame:
    return df.withWatermark(column, lateness) if lateness else df


# Aggregations ---------------------------------------------------------------


def hour_profile_counts(events: DataFrame) -> DataFrame:
    """Streaming (hour, total_events) over clean events."""
    return clean_events(events).groupBy("hour").agg(F.count(F.lit(1)).alias("total_events"))


def watch_counts(events: DataFrame) -> DataFrame:
    """Streaming (project_name, watch_events) over clean watch events."""
    return filter_event_type(clean_events(events)).groupBy("project_name").agg(F.count(F.lit(1)).alias("watch_events"))


def project_hour_counts(events: DataFrame) -> DataFrame:
    """Streaming (hour, project_name, event_count) over clean events, for leaderboards."""
    return clean_events(events).groupBy("hour", "project_name").agg(F.count(F.lit(1)).alias("event_count"))


def hour_window_counts(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming (window_start, events): clean events per one-hour event-time window."""
    ts = event_time(event_leaves(events)["created_at"])
    clean = clean_events_with(events, ts.alias("event_time")).where(F.col("event_time").isNotNull())
    clean = _with_watermark(clean, "event_time", lateness)
    return clean.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events")
    )


def bot_push_alerts(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming (window_start, repo_name, bot_pushes): pushes with a bot author per
    one-hour event-time window and repository."""
    leaves = event_leaves(events)
    pushes = events.where((leaves["type"] == PUSH_EVENT) & bot_flag(events)).select(
        event_time(leaves["created_at"]).alias("event_time"), leaves["repo_name"].alias("repo_name")
    )
    pushes = _with_watermark(pushes.where(F.col("event_time").isNotNull()), "event_time", lateness)
    return pushes.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "repo_name").agg(
        F.count(F.lit(1)).alias("bot_pushes")
    )



def start_aggregation(aggregated: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Publish a streaming aggregation to an upsert table."""
    return start_upserts(aggregated, table_path, checkpoint, **trigger)


def current_totals(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The current totals of an aggregation published with :func:`start_aggregation`."""
    return read_latest(spark, table_path, keys)


# Append sinks ----------------------------------------------------------------


def start_clean_events_sink(
    events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append clean events to a Parquet table; the file sink's log makes it exactly-once."""
    writer = clean_events(events).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start(table_path)


STREAM_LANDED_COLUMNS = ["id", "type", "created_at", "shard_file", "shard_date"]


def start_shard_ingest(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land shard lines continuously: object lines are parsed with the fixed schema and
    appended to a table partitioned by shard_date."""
    rows = landed_events(parse_lines(lines)).select(*STREAM_LANDED_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("shard_date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


# Equivalent SQL (DuckDB, over a view ``repo_events``) stating the final results
# of the windowed aggregations once every row has arrived.

_WINDOW_START_SQL = "make_timestamp(CAST(floor(epoch(ts) / 3600) * 3600 AS BIGINT) * 1000000)"

HOUR_WINDOW_COUNTS_SQL = (
    f"SELECT {_WINDOW_START_SQL} AS window_start, count(*) AS events "
    f"FROM ({EVENTS_SQL}) e WHERE {SURVIVES_SQL} AND ts IS NOT NULL GROUP BY 1"
)
BOT_PUSH_ALERTS_SQL = (
    f"SELECT {_WINDOW_START_SQL} AS window_start, repo.name AS repo_name, count(*) AS bot_pushes "
    f"FROM ({EVENTS_SQL}) e WHERE type = 'PushEvent' AND b AND ts IS NOT NULL GROUP BY 1, 2"
)
