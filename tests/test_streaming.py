"""Streaming jobs over hand-made event files that arrive in two steps, with a restart."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from repopulse.operators import cleaning
from repopulse.operators.ranking import top_k_in_hour
from repopulse.operators.counts import count_by_project_hour
from repopulse.plans import dashboard
from repopulse.schema import EVENT_DDL
from repopulse.streaming import jobs
from repopulse.streaming.upserts import read_latest
from tests.test_edge_rows import EDGE_ROWS


def _events(spark, rows, shard):
    data = []
    for event_id, kind, repo, created, emails in rows:
        commits = None if emails is None else [{"sha": "c", "author": {"email": e, "name": "n"}} for e in emails]
        data.append(
            {"id": event_id, "type": kind, "repo": {"name": repo}, "payload": {"commits": commits}, "created_at": created}
        )
    return spark.createDataFrame(data, EVENT_DDL).withColumn("shard_file", F.lit(shard))


def _feed(spark, tmp_path, run):
    """Write the edge rows as two arrivals, running the query after each (a restart)."""
    folder = str(tmp_path / "arrivals")
    first, second = EDGE_ROWS[:11], EDGE_ROWS[11:] + EDGE_ROWS[:3]
    for rows, shard in [(first, "2024-01-08-1.json.gz"), (second, "2024-01-09-2.json.gz")]:
        _events(spark, rows, shard).write.mode("append").parquet(folder)
        run(folder)
    both = _events(spark, first, "a").unionByName(_events(spark, second, "b"))
    return both


def test_hour_profile_survives_restart(spark, tmp_path):
    table, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")

    def run(folder):
        jobs.start_aggregation(jobs.hour_profile_counts(jobs.event_stream(spark, folder)), table, checkpoint).awaitTermination()

    everything = _feed(spark, tmp_path, run)
    got = {r.hour: r.total_events for r in read_latest(spark, table, ["hour"]).collect()}
    expected = {r.hour: r.total_events for r in dashboard.events_per_hour(cleaning.clean_events(everything)).collect()}
    assert got == expected


def test_retried_batch_is_not_counted_twice(spark, tmp_path):
    table, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")

    def run(folder):
        jobs.start_aggregation(jobs.hour_profile_counts(jobs.event_stream(spark, folder)), table, checkpoint).awaitTermination()

    everything = _feed(spark, tmp_path, run)
    # A re-run of the last micro-batch rewrites its own folder with the same rows.
    last = max(int(p.name.split("=")[1]) for p in (tmp_path / "totals").glob("batch_id=*"))
    again = spark.read.parquet(f"{table}/batch_id={last}")
    again.write.mode("overwrite").parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("overwrite").parquet(f"{table}/batch_id={last}")
    got = {r.hour: r.total_events for r in read_latest(spark, table, ["hour"]).collect()}
    assert sum(got.values()) == cleaning.clean_events(everything).count()


def test_leaderboard_and_windows_and_sink(spark, tmp_path):
    counts_table, windows_table, alerts_table = (str(tmp_path / n) for n in ["counts", "windows", "alerts"])
    sink = str(tmp_path / "sink")

    def run(folder):
        for build, table in [
            (jobs.project_hour_counts, counts_table),
            (jobs.hour_window_counts, windows_table),
            (jobs.bot_push_alerts, alerts_table),
        ]:
            jobs.start_aggregation(build(jobs.event_stream(spark, folder)), table, f"{table}-checkpoint").awaitTermination()
        jobs.start_clean_events_sink(jobs.event_stream(spark, folder), sink, f"{sink}-checkpoint").awaitTermination()

    everything = _feed(spark, tmp_path, run)
    clean = cleaning.clean_events(everything)

    board = top_k_in_hour(read_latest(spark, counts_table, ["hour", "project_name"]), 10)
    expected_board = top_k_in_hour(count_by_project_hour(clean), 10)
    assert Counter(map(tuple, board.collect())) == Counter(map(tuple, expected_board.collect()))

    windows = {r.window_start: r.events for r in read_latest(spark, windows_table, ["window_start"]).collect()}
    assert sum(windows.values()) == clean.where(F.col("hour").isNotNull()).count()

    alerts = read_latest(spark, alerts_table, ["window_start", "repo_name"]).collect()
    assert sum(r.bot_pushes for r in alerts) == 3

    assert Counter(map(tuple, spark.read.parquet(sink).collect())) == Counter(map(tuple, clean.collect()))


def test_compacted_totals_equal_full_read(spark, tmp_path):
    from repopulse.streaming.upserts import compact_upserts

    table, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    folder = str(tmp_path / "arrivals")

    def step(rows, shard):
        _events(spark, rows, shard).write.mode("append").parquet(folder)
        jobs.start_aggregation(jobs.hour_profile_counts(jobs.event_stream(spark, folder)), table, checkpoint).awaitTermination()

    step(EDGE_ROWS[:11], "2024-01-08-1.json.gz")
    compacted = str(tmp_path / "compacted")
    compact_upserts(spark, table, ["hour"], compacted)
    step(EDGE_ROWS[11:], "2024-01-08-2.json.gz")
    full = {r.hour: r.total_events for r in read_latest(spark, table, ["hour"]).collect()}
    folded = {r.hour: r.total_events for r in read_latest(spark, table, ["hour"], compacted).collect()}
    assert folded == full
    assert sum(full.values()) == cleaning.clean_events(_events(spark, EDGE_ROWS, "x")).count()
