"""Landed tables of the activity archive, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPO_EVENTS = "repo_events"
EVENT_LINES = "event_lines"
SHARD_DELIVERIES = "shard_deliveries"
AUTHOR_LABELS = "author_labels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``; columns and filters are pruned at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def repo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed archive events in the nested schema, with their ``shard_file``."""
    return read_table(spark, tables_dir, REPO_EVENTS)
