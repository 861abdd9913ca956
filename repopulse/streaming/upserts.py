"""Exactly-once results of streaming aggregations, without a transactional table format.

A streaming aggregation in ``update`` mode emits, per micro-batch, the groups
whose totals changed. ``foreachBatch`` writes them to the folder
``batch_id=<n>`` of an upsert table, overwriting that folder: a batch that is
re-run after a failure replaces its own output, so nothing is counted twice.
Readers take the row of the latest batch per key. Progress and state live in
the query's checkpoint, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def _batch_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def start_upserts(
    aggregated: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing the updated groups of a streaming aggregation to an upsert table.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on a ``processing_time`` trigger.
    """
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_batch_writer(table_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in keys and c != BATCH_COLUMN]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values], F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("latest")
    )
    return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values], F.col(f"latest.{BATCH_COLUMN}"))


def read_latest(spark: SparkSession, table_path: str, keys: list[str], compacted_path: str | None = None) -> DataFrame:
    """Current value of every key: its row from the latest batch that updated it.

    With ``compacted_path`` (written by :func:`compact_upserts`) only the batches
    after the compaction are read from the upsert table; partition pruning on
    ``batch_id`` skips the older folders.
    """
    versions = spark.read.parquet(table_path)
    if compacted_path:
        base = spark.read.parquet(compacted_path)
        last = base.agg(F.max(BATCH_COLUMN)).scalar()
        versions = base.unionByName(versions.where(F.col(BATCH_COLUMN) > last))
    return _latest_versions(versions, keys).drop(BATCH_COLUMN)


def compact_upserts(spark: SparkSession, table_path: str, keys: list[str], compacted_path: str) -> DataFrame:
    """Fold every batch of an upsert table into one row per key, with the batch it came
    from, written to a new folder ``compacted_path`` (an existing folder is an error)."""
    _latest_versions(spark.read.parquet(table_path), keys).write.mode("errorifexists").parquet(compacted_path)
    return spark.read.parquet(compacted_path)
