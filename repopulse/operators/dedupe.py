"""Removal of repeated archive events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import flatten_event, shard_hour_start


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id: a copy from the earliest shard that holds the id.

    Shards are ordered by the date and numeric hour in their file name. The
    first row per id is a ``row_number() = 1`` filter, which Spark plans with a
    partial ``WindowGroupLimit`` before the shuffle: every map task forwards one
    row per id, so an id repeated many times does not send every copy to one
    task. Rows come out in the flat layout with their shard file.
    """
    flat = flatten_event(events, "shard_file")
    shard_order = Window.partitionBy("id").orderBy(
        F.unix_seconds(shard_hour_start(F.col("shard_file"))).asc_nulls_last(), F.col("shard_file")
    )
    return flat.withColumn("_copy", F.row_number().over(shard_order)).where(F.col("_copy") == 1).drop("_copy")
