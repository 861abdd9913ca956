"""Validation, audits and landing of shard lines, checked against plain-Python rules."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repopulse.jobs import files
from repopulse.sources import incremental, shards
from repopulse.sources.tables import EVENT_LINES, SHARD_DELIVERIES, read_table
from tests import brute


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_quarantine_matches_json_rules(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    got = Counter((r.delivery_id, r.line_no, r.reason) for r in files.quarantine_bad_lines(spark, tables_dir).collect())
    assert got == brute.quarantine(tables_dir)
    assert {reason for (_, _, reason) in got} <= {"not_object", "mistyped"}


def test_quarantine_flags_each_kind_of_bad_line(spark):
    # Made-up lines for the test: valid, blank, broken, non-object and mistyped records.
    rows = [
        (1, 1, '{"id":"1","type":"WatchEvent"}'),
        (1, 2, "   "),
        (1, 3, '{"id":"2","typ'),
        (1, 4, "[1,2,3]"),
        (1, 5, "null"),
        (1, 6, '{"id":5}'),
        (1, 7, '{"payload":{"commits":[{"author":{"email":7}}]}}'),
        (1, 8, '{"public":"yes"}'),
        (1, 9, '{"extra":{"x":1},"payload":{"commits":null}}'),
        (1, 10, "{}"),
    ]
    lines = spark.createDataFrame(rows, "delivery_id BIGINT, line_no BIGINT, line STRING").withColumn(
        "shard_file", F.lit("2024-01-08-1.json.gz")
    )
    from repopulse.sources.shards import quarantine_bad_lines

    got = {r.line_no: r.reason for r in quarantine_bad_lines(lines).collect()}
    assert got == {3: "not_object", 4: "not_object", 5: "not_object", 6: "mistyped", 7: "mistyped", 8: "mistyped"}


def test_shard_completeness(spark, sf01):
    deliveries = brute.table(sf01, "shard_deliveries")
    hours = {}
    for name in deliveries.shard_file:
        day, hour = name[:10], int(name[11:].split(".")[0])
        hours.setdefault(day, set()).add(hour)
    got = {str(r.shard_date): (r.shards_present, list(r.missing_hours)) for r in files.shard_completeness(spark, sf01).collect()}
    assert got == {d: (len(h), [x for x in range(24) if x not in h]) for d, h in hours.items()}


def test_delivery_replacement_audit(spark, sf01):
    lines, deliveries = brute.table(sf01, "event_lines"), brute.table(sf01, "shard_deliveries")
    by_delivery = {d: Counter(g.line) for d, g in lines.groupby("delivery_id")}
    expected = {}
    for d, old in zip(deliveries.delivery_id, deliveries.replaces_delivery_id):
        if old == old and old is not None:
            a, b = by_delivery.get(int(old), Counter()), by_delivery.get(d, Counter())
            expected[d] = (sum(a.values()), sum(b.values()), sum((a - b).values()), sum((b - a).values()))
    got = {
        r.delivery_id: (r.old_lines, r.new_lines, r.dropped_lines, r.added_lines)
        for r in files.delivery_replacement_audit(spark, sf01).collect()
    }
    assert got == expected


def _landed_counter(df):
    return Counter((r.delivery_id, r.id, r.shard_file) for r in df.collect())


def test_incremental_ingest_in_one_run(spark, sf01):
    assert _landed_counter(files.incremental_shard_ingest(spark, sf01)) == brute.landed_ids(sf01)


def test_incremental_ingest_over_several_runs_and_a_repeat(spark, sf01, tmp_path):
    lines, deliveries = read_table(spark, sf01, EVENT_LINES), read_table(spark, sf01, SHARD_DELIVERIES)
    times = sorted(r.delivered_at for r in deliveries.select("delivered_at").collect())
    table = str(tmp_path / "landed")
    cuts = [times[len(times) // 3], times[len(times) // 3], times[2 * len(times) // 3], None]
    applied = [incremental.apply_deliveries(spark, lines, deliveries, table, until=t) for t in cuts]
    assert applied[1] == 0 and sum(applied) == len(times)
    assert _landed_counter(incremental.read_landed(spark, table)) == brute.landed_ids(sf01)


def test_incremental_run_repeated_after_a_stop_before_logging(spark, sf01, tmp_path):
    """A run that wrote its rows but not its log is repeated without duplicates."""
    lines, deliveries = read_table(spark, sf01, EVENT_LINES), read_table(spark, sf01, SHARD_DELIVERIES)
    table = str(tmp_path / "landed")
    incremental.apply_deliveries(spark, lines, deliveries, table)
    log = f"{table}/_deliveries"
    first_half = spark.read.parquet(log).orderBy("delivery_id").limit(70)
    lost_log = str(tmp_path / "log_copy")
    first_half.write.parquet(lost_log)
    spark.read.parquet(lost_log).write.mode("overwrite").parquet(log)
    incremental.apply_deliveries(spark, lines, deliveries, table)
    assert _landed_counter(incremental.read_landed(spark, table)) == brute.landed_ids(sf01)


def test_replacement_without_rows_leaves_no_old_rows(spark, tmp_path):
    # Made-up deliveries for the test: the second replaces the first with a blank line only.
    deliveries = spark.createDataFrame(
        [(1, "2024-01-08-1.json.gz", "2024-01-08 02:00:00", None), (2, "2024-01-08-1.json.gz", "2024-01-08 03:00:00", 1)],
        "delivery_id BIGINT, shard_file STRING, delivered_at STRING, replaces_delivery_id BIGINT",
    ).withColumn("delivered_at", F.to_timestamp("delivered_at"))
    lines = spark.createDataFrame(
        [(1, 1, '{"id":"a","type":"WatchEvent"}'), (1, 2, '{"id":"b"}'), (2, 1, "   ")],
        "delivery_id BIGINT, line_no BIGINT, line STRING",
    )
    table = str(tmp_path / "landed")
    first = incremental.apply_deliveries(spark, lines, deliveries, table, until="2024-01-08 02:30:00")
    assert first == 1 and incremental.read_landed(spark, table).count() == 2
    incremental.apply_deliveries(spark, lines, deliveries, table)
    assert incremental.read_landed(spark, table).count() == 0


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_delivered_events_per_hour_matches_plain_parse(spark, request, where):
    import re
    from datetime import datetime, timezone

    tables_dir = request.getfixturevalue(where)
    lines, deliveries = brute.table(tables_dir, "event_lines"), brute.table(tables_dir, "shard_deliveries")
    current = brute.current_delivery_ids(deliveries)
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
    expected = Counter()
    for delivery_id, line in zip(lines.delivery_id, lines.line):
        obj = brute.parse_object(line) if delivery_id in current and not brute.is_blank(line) else None
        if obj is None:
            continue
        kind = obj.get("type") if isinstance(obj.get("type"), str) else None
        payload = obj.get("payload") if isinstance(obj.get("payload"), dict) else {}
        commits = payload.get("commits") if isinstance(payload.get("commits"), list) else None
        if commits is None:
            flag = None
        else:
            emails = [
                (c.get("author") or {}).get("email") if isinstance(c, dict) and isinstance(c.get("author"), dict) else None
                for c in commits
            ]
            emails = [e if isinstance(e, str) else None for e in emails]
            flag = True if any(e is not None and "bot@" in e for e in emails) else (None if None in emails else False)
        if kind == "PushEvent" and flag is not False:
            continue
        if kind is None and flag is not False:
            continue
        created = obj.get("created_at") if isinstance(obj.get("created_at"), str) else None
        hour = None
        if created and iso.match(created):
            try:
                hour = datetime.fromisoformat(created.replace("Z", "+00:00")).astimezone(timezone.utc).hour
            except ValueError:
                hour = None
        expected[hour] += 1
    got = {r.hour: r.total_events for r in files.delivered_events_per_hour(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_stop_during_a_write_loses_nothing(spark, sf01, tmp_path):
    """A delivery whose partition was being replaced when the run stopped is landed again."""
    lines, deliveries = read_table(spark, sf01, EVENT_LINES), read_table(spark, sf01, SHARD_DELIVERIES)
    whole, table = str(tmp_path / "whole"), str(tmp_path / "landed")
    incremental.apply_deliveries(spark, lines, deliveries, whole)
    landed = spark.read.parquet(whole)
    lost = landed.agg(F.min("delivery_id")).first()[0]
    # What the stopped run had written: every partition but one, and no log entry.
    landed.where(F.col("delivery_id") != lost).write.partitionBy("shard_date", "delivery_id").parquet(table)
    assert incremental.apply_deliveries(spark, lines, deliveries, table) == deliveries.count()
    assert _landed_counter(incremental.read_landed(spark, table)) == brute.landed_ids(sf01)


def test_landing_a_later_hour_keeps_earlier_ones(spark, tmp_path):
    # Made-up shard files for the test.
    for hour in (0, 1):
        with gzip.open(tmp_path / f"2024-01-08-{hour}.json.gz", "wt") as file:
            file.write(f'{{"id":"{hour}"}}\n')
    table = str(tmp_path / "landed")
    for hour in (0, 1, 1):
        landed = shards.ingest_hourly_shards(spark, str(tmp_path / f"2024-01-08-{hour}.json.gz"), table)
    assert sorted(row.id for row in landed.collect()) == ["0", "1"]
