"""Hourly activity totals kept current as shard deliveries arrive and are replaced.

The store is a folder of Parquet tables. Every run that has something to apply writes
new folders and at last one log file, which makes the run count as a whole:

* ``counts/run=<name>`` — what each newly applied delivery adds, counted from its lines
  once and never again. When a delivery is replaced, these counts are taken back;
* ``totals/run=<name>`` — the totals of the event dates that the run changed. A date's
  totals are those of the last run that wrote it, so other dates are not rewritten;
* ``log`` — applied deliveries and rewritten dates of each run.

A run that stops before its log file is written leaves folders that nobody reads, and
the next run starts from the same state. Only one run may write to a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from repopulse.functions import event_date, event_leaves, event_time
from repopulse.operators.cleaning import clean_events_with
from repopulse.sources.shards import delivery_lines, flat_events, parse_lines

KEYS = ["event_date", "hour", "type", "project_name"]
TOTALS_SCHEMA = "event_date DATE, hour INT, type STRING, project_name STRING, events BIGINT"
# A row names either an applied delivery or, with ``rewritten``, an event date (which may be NULL).
LOG_SCHEMA = (
    "turn INT, run STRING, delivery_id BIGINT, replaces_delivery_id BIGINT, rewritten BOOLEAN, event_date DATE"
)


def activity_counts(events: DataFrame, *by: str) -> DataFrame:
    """Clean events per UTC date, hour, type and project, and per column of ``by``."""
    date = event_date(event_time(event_leaves(events)["created_at"])).alias("event_date")
    clean = clean_events_with(events, date, *map(F.col, by))
    return clean.groupBy(*by, *KEYS).agg(F.count(F.lit(1)).alias("events"))


def delivered_counts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``activity_counts`` of each of ``deliveries``, read from its lines."""
    events = flat_events(parse_lines(delivery_lines(lines, deliveries)).where("is_object"), "delivery_id")
    return activity_counts(events, "delivery_id")


def _log(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _replaced(log: DataFrame) -> DataFrame:
    return log.where(F.col("replaces_delivery_id").isNotNull()).select(F.col("replaces_delivery_id").alias("delivery_id")).distinct()


def _dates_of(log: DataFrame) -> DataFrame:
    """(event_date, run): which run wrote each date last."""
    return log.where("rewritten").groupBy("event_date").agg(F.max_by("run", "turn").alias("run"))


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals: one row per date, hour, type and project with at least one event."""
    dates = _dates_of(_log(spark, store))
    # Folder names only, at most one per event date.
    runs = [row.run for row in dates.select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    folders = [f"{store}/totals/run={run}" for run in runs]
    totals = spark.read.schema(f"{TOTALS_SCHEMA}, run STRING").option("basePath", f"{store}/totals").parquet(*folders)
    last = dates.select(F.col("event_date").alias("date"), F.col("run").alias("last_run"))
    current = totals.join(last, (F.col("run") == F.col("last_run")) & F.col("event_date").eqNullSafe(F.col("date")), "left_semi")
    return current.where(F.col("events") > 0).select(*KEYS, "events")


def apply_deliveries(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: str, until=None) -> int:
    """Bring the totals up to the deliveries that arrived at or before ``until`` (all when None).

    ``lines`` holds (delivery_id, line); ``deliveries`` is the arrival log (delivery_id,
    shard_file, delivered_at, replaces_delivery_id). Returns the number of deliveries applied.
    Needs the session's checkpoint directory.
    """
    store = store.rstrip("/")
    log = _log(spark, store)
    arrived = deliveries if until is None else deliveries.where(F.col("delivered_at") <= F.lit(until))
    applied = log.where(F.col("delivery_id").isNotNull())
    pending = arrived.join(applied, "delivery_id", "left_anti").select("delivery_id", "shard_file", "replaces_delivery_id").checkpoint()
    count = pending.count()
    if not count:
        return 0
    turn = (log.agg(F.max("turn")).first()[0] or 0) + 1
    run = uuid.uuid4().hex[:12]

    replaced_now, replaced_before = _replaced(pending), _replaced(log)
    # A delivery whose replacement is known already never counts.
    counted = pending.join(replaced_now, "delivery_id", "left_anti").join(replaced_before, "delivery_id", "left_anti")
    delivered_counts(lines, counted).write.parquet(f"{store}/counts/run={run}")
    added = spark.read.schema(f"delivery_id BIGINT, {TOTALS_SCHEMA}").parquet(f"{store}/counts/run={run}")
    change = added.select(*KEYS, "events")
    if turn > 1:
        taken_back = applied.select("delivery_id", "run").join(replaced_now, "delivery_id").join(replaced_before, "delivery_id", "left_anti")
        earlier = spark.read.schema(f"delivery_id BIGINT, {TOTALS_SCHEMA}, run STRING").parquet(f"{store}/counts")
        change = change.union(earlier.join(taken_back, ["run", "delivery_id"]).select(*KEYS, -F.col("events")))
    change = change.groupBy(*KEYS).agg(F.sum("events").alias("events")).where(F.col("events") != 0).checkpoint()

    dates = change.select("event_date").distinct().checkpoint()
    known = read_totals(spark, store)
    same_date = known["event_date"].eqNullSafe(dates["event_date"])
    totals = known.join(dates, same_date, "left_semi").union(change).groupBy(*KEYS).agg(F.sum("events").alias("events"))
    totals.write.parquet(f"{store}/totals/run={run}")

    of_run = [F.lit(turn).alias("turn"), F.lit(run).alias("run")]
    none = lambda kind: F.lit(None).cast(kind)
    entries = pending.select(*of_run, "delivery_id", "replaces_delivery_id", F.lit(False), none("date")).union(
        dates.select(*of_run, none("bigint"), none("bigint"), F.lit(True), "event_date")
    )
    # One file, which appears as a whole or not at all.
    names = [field.split()[0] for field in LOG_SCHEMA.split(", ")]
    entries.toDF(*names).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return count


# Equivalent SQL (DuckDB): the totals computed afresh from a view ``delivered_events`` with the
# flat events of the current deliveries.
ACTIVITY_TOTALS_SQL = r"""
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS event_date, CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour,
       type, string_split(repo_name, '/')[2] AS project_name, count(*) AS events
FROM (SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                     THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS ts,
             list_transform(payload_commits, lambda c: c.author_email) AS emails
      FROM delivered_events) e
WHERE NOT (type = 'PushEvent' AND CASE
    WHEN emails IS NULL THEN NULL
    WHEN len(list_filter(emails, lambda m: m LIKE '%bot@%')) > 0 THEN TRUE
    WHEN len(list_filter(emails, lambda m: m IS NULL)) > 0 THEN NULL
    ELSE FALSE END)
GROUP BY ALL
"""
