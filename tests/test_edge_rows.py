"""Cleaning and dashboard rules on hand-made rows that cover each edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repopulse.functions.colors import heat_color, intensity
from repopulse.operators import cleaning
from repopulse.plans import dashboard
from repopulse.schema import EVENT_DDL

# Made-up events for the test: (id, type, repo name, created_at, commit emails or None).
EDGE_ROWS = [
    ("1", "WatchEvent", "a/x", "2024-01-08T00:00:00Z", None),
    ("1", "WatchEvent", "a/x", "2024-01-08T00:00:00Z", None),
    ("2", "WatchEvent", "b/x", "2024-01-08T00:59:59Z", None),
    ("3", "WatchEvent", "a/y", "2024-01-08T23:59:59Z", None),
    ("4", "WatchEvent", "orphan", "2024-01-08T01:00:00Z", None),
    ("5", "WatchEvent", "a/x", "2024-01-09T01:00:00Z", None),
    ("6", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["dev@example.com"]),
    ("7", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["ci-bot@example.com"]),
    ("8", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["dev@example.com", "ci-bot@example.com"]),
    ("9", "PushEvent", "a/x", "2024-01-08T01:10:00Z", []),
    ("10", "PushEvent", "a/x", "2024-01-08T01:10:00Z", None),
    ("11", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["dev@example.com", None]),
    ("12", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["helper[bot]@example.com"]),
    ("13", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["CI-BOT@example.com"]),
    ("14", "PushEvent", "a/x", "2024-01-08T01:10:00Z", ["talbot@example.com"]),
    ("15", "IssuesEvent", "a/x", "2024-01-08T01:10:00Z", ["ci-bot@example.com"]),
    ("16", None, "a/x", "2024-01-08T01:10:00Z", ["dev@example.com"]),
    ("17", None, "a/x", "2024-01-08T01:10:00Z", None),
    ("18", "ForkEvent", "a/b/c", "2024-01-08T01:30:00+02:00", None),
    ("19", "ForkEvent", "a/", "2024-01-08T02:00:00Z", None),
    ("20", "ForkEvent", "a/x", "garbage", None),
    ("21", "pushevent", "a/x", "2024-01-08 03:00:00", ["ci-bot@example.com"]),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for event_id, kind, repo, created, emails in EDGE_ROWS:
        commits = None if emails is None else [{"sha": "c", "author": {"email": e, "name": "n"}} for e in emails]
        rows.append({"id": event_id, "type": kind, "repo": {"name": repo}, "payload": {"commits": commits}, "created_at": created})
    return spark.createDataFrame(rows, EVENT_DDL)


def test_clean_rows(spark, events):
    got = [(r.type or "", r.project_name, r.hour) for r in cleaning.clean_events(events).collect()]
    kept = {"1", "2", "3", "4", "5", "6", "9", "12", "13", "15", "16", "18", "19", "20", "21"}
    assert len(got) == len(kept) + 1
    assert ("ForkEvent", "b", 23) in got and ("ForkEvent", "", 2) in got and ("ForkEvent", "x", None) in got
    assert ("pushevent", "x", None) in got
    assert ("WatchEvent", None, 1) in got


def test_bot_flags(spark, events):
    flags = {r.id: r.has_bot_commit for r in cleaning.bot_commit_flags(events).collect()}
    assert flags["7"] is True and flags["8"] is True and flags["14"] is True
    assert flags["9"] is False and flags["12"] is False and flags["13"] is False
    assert flags["10"] is None and flags["11"] is None and flags["1"] is None
    audit = {r.reason: r.events for r in cleaning.bot_filter_audit(events).collect()}
    assert audit == {"kept": 16, "bot": 3, "undecidable": 3}


def test_dashboard_results(spark, events):
    clean = cleaning.clean_events(events)
    assert [tuple(r) for r in dashboard.events_per_hour(clean).collect()] == [
        (None, 2), (0, 3), (1, 8), (2, 1), (23, 2)
    ]
    assert [tuple(r) for r in dashboard.top_watched(clean).collect()] == [("x", 4), (None, 1), ("y", 1)]
    hourly = [(r.project_name, r.total_watch_events, dict(r.hourly_watch_events)) for r in dashboard.top_watched_hourly(clean).collect()]
    assert hourly == [("x", 4, {0: 3, 1: 1}), ("y", 1, {23: 1})]
    boards = {r.hour: [(e.project_name, e.event_count) for e in r.projects] for r in dashboard.top_projects_by_hour(clean).collect()}
    assert boards == {None: [("x", 2)], 0: [("x", 3)], 1: [("x", 7), (None, 1)], 2: [("", 1)], 23: [("b", 1), ("y", 1)]}
    overview = {r.hour: r.projects for r in dashboard.hourly_overview(clean).collect()}
    assert overview[None] is None and len(overview) == 5
    heat = dashboard.watch_heatmap(clean).collect()
    assert len(heat) == 48 and sum(r.watch_events == 0 for r in heat) == 45
    assert max(r.watch_events for r in heat) == 3


def test_heat_scale_rounds_half_up(spark):
    frame = spark.createDataFrame([(n,) for n in range(5)], "n BIGINT")
    n, top = F.col("n"), F.lit(4)
    got = frame.select("n", intensity(n, top).alias("i"), heat_color(n, top).alias("c")).orderBy("n").collect()
    assert [r.c for r in got] == [
        "rgba(247, 247, 247, 1)",
        "rgba(179, 177, 72, 1)",
        "rgba(255, 167, 38, 1)",
        "rgba(144, 159, 141, 1)",
        "rgba(33, 150, 243, 1)",
    ]
    assert [r.i for r in got] == [0.0, 0.25, 0.5, 0.75, 1.0]


def test_empty_input(spark):
    empty = spark.createDataFrame([], EVENT_DDL)
    clean = cleaning.clean_events(empty)
    assert dashboard.events_per_hour(clean).count() == 0
    assert dashboard.top_projects_by_hour(clean).count() == 0
    assert [tuple(r) for r in dashboard.max_watch_cell(clean).collect()] == [(0,)]


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_substring_bot_flag_equals_per_email_test(spark, request, where):
    from repopulse.functions.bots import has_bot_commit, is_bot_email
    from repopulse.sources.tables import repo_events

    events = repo_events(spark, request.getfixturevalue(where))
    emails = F.col("payload.commits.author.email")
    per_email = F.exists(emails, lambda e: is_bot_email(e, "%bot@%"))
    differing = events.where(~has_bot_commit(emails, "%bot@%").eqNullSafe(per_email))
    assert differing.count() == 0
    assert events.where(has_bot_commit(emails, "%b_t@%").isNull()).count() > 0
