"""Jobs over the shard line and delivery tables: validation, audits and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators.cleaning import clean_events
from repopulse.plans import dashboard
from repopulse.plans.result_rows import result_rows
from repopulse.session import new_work_dir, use_utc
from repopulse.sources import incremental, rollup, shards
from repopulse.sources.tables import EVENT_LINES, SHARD_DELIVERIES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, EVENT_LINES)


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, SHARD_DELIVERIES)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines of the current deliveries, with the reason."""
    current = shards.current_deliveries(_deliveries(spark, tables_dir))
    return shards.quarantine_bad_lines(shards.delivery_lines(_lines(spark, tables_dir), current))


def shard_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard date: how many of the 24 hourly shards arrived, and the missing hours."""
    return shards.shard_completeness(_deliveries(spark, tables_dir))


def delivery_replacement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each redelivered shard: old and new line counts and the lines dropped and added."""
    return shards.delivery_replacement_audit(_lines(spark, tables_dir), _deliveries(spark, tables_dir))


def incremental_shard_ingest(spark: SparkSession, tables_dir: str, table_path: str | None = None, until=None) -> DataFrame:
    """Apply the deliveries that arrived (up to ``until``) to the landed table and return it.

    Without ``table_path`` the table is created in a new folder under the
    session's checkpoint directory.
    """
    table_path = table_path or new_work_dir(spark, "deliveries")
    incremental.apply_deliveries(
        spark,
        _lines(spark, tables_dir),
        _deliveries(spark, tables_dir),
        table_path,
        until=until,
    )
    return incremental.read_landed(spark, table_path)


def delivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines of the current deliveries, parsed into the flat event layout."""
    current = shards.current_deliveries(_deliveries(spark, tables_dir))
    lines = shards.delivery_lines(_lines(spark, tables_dir), current)
    return shards.landed_events(shards.parse_lines(lines))


def delivered_events_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per hour of day over the events as the shard deliveries carry them,
    parsed from the raw lines (the landing path) rather than from the parsed table."""
    return dashboard.events_per_hour(clean_events(delivered_events(spark, tables_dir)))


def landed_dashboard(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The six dashboard results from the landed shard lines alone, one row per count.

    The lines of the current deliveries are landed at ``table_path``, by default a new folder
    under the session's checkpoint directory.
    """
    table_path = table_path or new_work_dir(spark, "landed")
    landed = shards.land(delivered_events(spark, tables_dir), table_path)
    return result_rows(clean_events(landed).checkpoint())


def incremental_activity_rollup(spark: SparkSession, tables_dir: str, store: str | None = None, until=None) -> DataFrame:
    """Bring stored hourly activity totals up to the deliveries that arrived (up to ``until``) and return them.

    Without ``store`` the totals are created in a new folder under the session's checkpoint directory.
    """
    store = store or new_work_dir(spark, "activity-totals")
    rollup.apply_deliveries(spark, _lines(spark, tables_dir), _deliveries(spark, tables_dir), store, until=until)
    return rollup.read_totals(spark, store)
