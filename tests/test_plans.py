"""Physical plans: pruned scans, map-side work, bounded broadcasts and no Python rows."""

from __future__ import annotations

from repopulse.jobs import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bot_filter_reads_only_the_email_leaf(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(batch.clean_events(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "payload:struct<commits:array<struct<author:struct<email:string>>>>" in plan
    assert "message" not in plan and "actor" not in plan


def test_watch_results_skip_commits_and_push_the_type_filter(spark, sf01):
    plan = _plan(batch.top_watched_hourly(spark, sf01))
    assert "EqualTo(type,WatchEvent)" in plan
    assert "commits" not in plan
    assert plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in plan


def test_top_watched_is_a_map_side_top_n(spark, sf01):
    plan = _plan(batch.top_watched(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_overview_reuses_the_counts_shuffle(spark, sf01):
    plan = _executed_plan(batch.hourly_overview(spark, sf01))
    assert "ReusedExchange" in plan


def test_leaderboards_use_a_bounded_broadcast_not_a_window_over_projects(spark, sf01):
    plan = _executed_plan(batch.top_projects_by_hour(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "rank(" not in plan


def test_daily_leaders_limit_before_the_shuffle(spark, sf01):
    plan = _plan(batch.watch_leaders_by_day(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_heatmap_maximum_is_a_scalar_subquery(spark, sf01):
    plan = _executed_plan(batch.watch_cell_colors(spark, sf01))
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_rows_in_dashboard_results(spark, sf01):
    for job in [batch.events_per_hour, batch.top_watched, batch.top_watched_hourly, batch.top_projects_by_hour,
                batch.hourly_overview, batch.watch_heatmap, batch.dedupe_events, batch.commit_counts_by_author]:
        plan = _executed_plan(job(spark, sf01))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_keep_where_selects_rows_without_copying_the_parse(spark):
    from pyspark.sql import functions as F

    from repopulse.functions.rows import keep_where

    # Made-up lines for the test.
    lines = spark.createDataFrame([('{"a": 1}',), ('{"a": 2}',), ("oops",)], "line STRING")
    parsed = lines.withColumn("j", F.from_json("line", "a INT"))
    kept = keep_where(parsed, F.col("j.a") > 1)
    assert [r.line for r in kept.collect()] == ['{"a": 2}']
    assert kept.columns == ["line", "j"]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    naive = parsed.where(F.col("j.a") > 1)
    assert naive._jdf.queryExecution().optimizedPlan().toString().count("from_json") >= 1
