"""Incremental landing of shard deliveries in arrival order.

A delivery is one arrival of one shard file; a redelivery supersedes the
content of the delivery it replaces. Each delivery has partitions of its own in
the table. A run writes only those of the deliveries that arrived up to a point in
time and were not applied yet, then adds them to the table's delivery log. Nothing
that an earlier run landed is rewritten: a run that stopped anywhere before its log
entry is repeated by the next one, which overwrites the same partitions.

Readers leave out the rows of replaced deliveries, which the log names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from repopulse.session import checkpoint_root
from repopulse.sources.shards import landed_events, parse_lines

LANDED_COLUMNS = ["delivery_id", "id", "type", "created_at", "shard_file", "shard_date"]
_LANDED_SCHEMA = (
    "delivery_id BIGINT, id STRING, type STRING, created_at STRING, shard_file STRING, shard_date DATE"
)
_LOG_SCHEMA = "delivery_id BIGINT, replaces_delivery_id BIGINT, applied_at TIMESTAMP"


def applied_deliveries(spark: SparkSession, log_path: str) -> DataFrame:
    """Ids of the deliveries already applied to the table."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def landed_delivery_rows(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows that the lines of ``deliveries`` give, tagged with their delivery id."""
    tagged = lines.select("delivery_id", "line").join(deliveries.select("delivery_id", "shard_file"), "delivery_id")
    return landed_events(parse_lines(tagged), "delivery_id").select(*LANDED_COLUMNS)


def apply_deliveries(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, table_path: str, until=None) -> int:
    """Apply the pending deliveries that arrived at or before ``until`` (all when None).

    ``lines`` holds (delivery_id, line_no, line); ``deliveries`` is the arrival
    log (delivery_id, shard_file, delivered_at, replaces_delivery_id). Returns
    the number of deliveries applied by this run.
    """
    log_path = f"{table_path.rstrip('/')}/_deliveries"
    arrived = deliveries if until is None else deliveries.where(F.col("delivered_at") <= F.lit(until))
    pending = arrived.join(applied_deliveries(spark, log_path).select("delivery_id"), "delivery_id", "left_anti")
    # Fixed here, before the log that it depends on is appended to.
    checkpoint_root(spark)
    run = pending.select("delivery_id", "shard_file", "replaces_delivery_id").checkpoint()
    count = run.count()
    if not count:
        return 0
    # A delivery replaced by a later one of the same run contributes no rows.
    replaced = run.select(F.col("replaces_delivery_id").alias("delivery_id"))
    (
        landed_delivery_rows(lines, run.join(replaced, "delivery_id", "left_anti"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard_date", "delivery_id")
        .parquet(table_path)
    )
    (
        run.select("delivery_id", "replaces_delivery_id")
        .withColumn("applied_at", F.current_timestamp())
        .write.mode("append")
        .parquet(log_path)
    )
    return count


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table in its column order, without rows of replaced deliveries
    (an anti-join with the replaced ids, one row per replacement)."""
    replaced = (
        applied_deliveries(spark, f"{table_path.rstrip('/')}/_deliveries")
        .where(F.col("replaces_delivery_id").isNotNull())
        .select(F.col("replaces_delivery_id").alias("delivery_id"))
    )
    landed = spark.read.schema(_LANDED_SCHEMA).parquet(table_path)
    return landed.join(replaced, "delivery_id", "left_anti").select(*LANDED_COLUMNS)
