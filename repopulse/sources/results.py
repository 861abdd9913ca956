"""Sinks for dashboard results: stored result tables and JSON-lines exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.plans import dashboard

# The dashboard's results, by name, as functions of the clean events.
DASHBOARD_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "events_per_hour": dashboard.events_per_hour,
    "top_watched": dashboard.top_watched,
    "top_watched_hourly": dashboard.top_watched_hourly,
    "top_projects_by_hour": dashboard.top_projects_by_hour,
    "hourly_overview": dashboard.hourly_overview,
    "watch_heatmap": dashboard.watch_heatmap,
}

# The results the service API returns, in the order it lists them.
SERVICE_RESULTS = ["events_per_hour", "top_watched", "top_watched_hourly", "top_projects_by_hour"]


def materialize(spark: SparkSession, df: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """Store ``df`` as a Parquet table once and serve the stored copy afterwards.

    Without ``refresh`` an existing table is kept and ``df`` is not computed;
    with ``refresh`` it is recomputed and overwritten. What a stopped write left
    behind does not count as a table.
    """
    if refresh or not _stored(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stored(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


def store_results(
    spark: SparkSession, clean: DataFrame, store: str, refresh: bool = False, names: list[str] | None = None
) -> DataFrame:
    """Compute and store dashboard results once; serve the stored copies afterwards.

    Without ``refresh`` a result that is already stored is kept unchanged and
    a missing one is computed. With ``refresh`` every result is recomputed from
    ``clean`` and overwritten. When anything is computed, the clean rows (three
    narrow columns) are checkpointed once and every result is derived from
    them, so the raw events are scanned and filtered once rather than once per
    result; this needs the session's checkpoint directory. Returns (result,
    rows): the row count of each stored table.
    """
    names = names or list(DASHBOARD_RESULTS)
    wanted = [name for name in names if refresh or not _stored(spark, f"{store}/{name}")]
    if wanted:
        shared = clean.checkpoint()
        for name in wanted:
            DASHBOARD_RESULTS[name](shared).write.mode("overwrite").parquet(f"{store}/{name}")
    counts = [
        spark.read.parquet(f"{store}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("result"), "rows")
        for name in names
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored dashboard result."""
    return spark.read.parquet(f"{store}/{name}")


def export_json(spark: SparkSession, clean: DataFrame, out: str, names: list[str] | None = None) -> DataFrame:
    """Write results as JSON-lines folders, one per result, as the service returned them.

    NULL values are written as ``null`` rather than omitted, map keys become
    JSON strings and text is written as UTF-8. ``out`` must not hold the
    results yet (an existing folder is an error, never replaced). The clean
    rows are checkpointed once (in the session's checkpoint directory) and
    every result is derived from them. Returns (result, line) for every written
    record.
    """
    names = names or SERVICE_RESULTS
    shared = clean.checkpoint()
    for name in names:
        writer = DASHBOARD_RESULTS[name](shared).write.mode("errorifexists")
        writer.option("ignoreNullFields", "false").json(f"{out}/{name}")
    lines = [
        spark.read.option("lineSep", "\n")
        .text(f"{out}/{name}")
        .select(F.lit(name).alias("result"), F.col("value").alias("line"))
        for name in names
    ]
    result = lines[0]
    for frame in lines[1:]:
        result = result.unionByName(frame)
    return result
