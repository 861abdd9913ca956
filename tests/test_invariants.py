"""Laws that tie the results together, and a property test of the bot flag."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repopulse.functions.bots import has_bot_commit
from repopulse.operators import cleaning, counts
from repopulse.plans import dashboard
from repopulse.sources.tables import repo_events


@pytest.fixture(params=["sf01", "odd_dir"])
def clean(spark, request):
    return cleaning.clean_events(repo_events(spark, request.getfixturevalue(request.param)))


def test_hourly_counts_sum_to_clean_rows(clean):
    assert dashboard.events_per_hour(clean).agg(F.sum("total_events")).first()[0] == clean.count()
    assert counts.count_by_project_hour(clean).agg(F.sum("event_count")).first()[0] == clean.count()


def test_hour_maps_sum_to_totals_without_null_hours(clean):
    watch = clean.where((F.col("type") == "WatchEvent") & F.col("project_name").isNotNull())
    nulls = {r.project_name: r.n for r in watch.groupBy("project_name").agg(F.count_if(F.col("hour").isNull()).alias("n")).collect()}
    for r in dashboard.project_hour_maps(clean).collect():
        assert sum(r.hourly_watch_events.values()) + nulls[r.project_name] == r.total_watch_events


def test_top_watched_lists_agree_on_named_projects(clean):
    ranked = {r.project_name: r.watch_events for r in dashboard.top_watched(clean, 100000).collect() if r.project_name is not None}
    for r in dashboard.top_watched_hourly(clean).collect():
        assert ranked[r.project_name] == r.total_watch_events


def test_dense_grid_has_24_cells_per_project(clean):
    per_project = Counter(r.project_name for r in dashboard.dense_watch_grid(clean).collect())
    assert set(per_project.values()) == {24}


def test_repartitioning_changes_nothing(spark, sf01):
    events = repo_events(spark, sf01)
    for build in [dashboard.events_per_hour, dashboard.top_projects_by_hour, dashboard.watch_heatmap]:
        base = Counter(map(repr, build(cleaning.clean_events(events)).collect()))
        shuffled = Counter(map(repr, build(cleaning.clean_events(events.repartition(7, "id"))).collect()))
        assert base == shuffled


def _expected_flag(emails):
    if emails is None:
        return None
    if any(e is not None and "bot@" in e for e in emails):
        return True
    if any(e is None for e in emails):
        return None
    return False


EMAIL = st.one_of(
    st.none(),
    st.sampled_from(["bot@x", "ci-bot@example.com", "robot@x", "talbot@x", "bot", "@x", "BOT@x", "b\x00ot@x", "bot\x00@", ""]),
    st.text(alphabet="bot@\x00 .x", max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(EMAIL, max_size=5)), min_size=1, max_size=60))
def test_bot_flag_matches_plain_rule(spark, lists):
    rows = [(i, emails) for i, emails in enumerate(lists)]
    frame = spark.createDataFrame(rows, "i INT, emails ARRAY<STRING>")
    got = {r.i: r.b for r in frame.select("i", has_bot_commit(F.col("emails")).alias("b")).collect()}
    assert got == {i: _expected_flag(emails) for i, emails in rows}
