"""Bus factor of repositories and what their watchers do next."""

from __future__ import annotations

import random
from statistics import median

import pytest

from repopulse.jobs import analyses
from repopulse.operators import repositories
from repopulse.operators.medians import exact_medians
from repopulse.sources.tables import repo_events
from tests.compare import assert_same_rows

CASES = {
    "repository_bus_factor": (analyses.repository_bus_factor, repositories.REPOSITORY_BUS_FACTOR_SQL),
    "watcher_followups": (analyses.watcher_followups, repositories.WATCHER_FOLLOWUPS_SQL),
}

EVENT = (
    "type STRING, actor STRUCT<id: BIGINT, login: STRING>, repo STRUCT<name: STRING>, "
    "payload STRUCT<commits: ARRAY<STRUCT<sha: STRING, author: STRUCT<email: STRING>>>>, created_at STRING"
)


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, request, where, name):
    tables_dir = request.getfixturevalue(where)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("operator", [repositories.repository_bus_factor, repositories.watcher_followups])
def test_repeated_rows_change_nothing(spark, sf01, operator):
    events = repo_events(spark, sf01)
    assert sorted(operator(events.union(events)).collect()) == sorted(operator(events).collect())


def _push(repo, *commits):
    """A made-up push of (sha, email) commits."""
    return "PushEvent", (1, "x"), (repo,), ([(sha, (email,)) for sha, email in commits],), None


def test_bus_factor_counts_each_commit_once_and_exactly_half_is_enough(spark):
    rows = [
        # Half of the four commits are by one author; a repeated push and a commit without sha add nothing.
        _push("o/half", ("1", "a"), ("2", "a"), ("3", "b"), ("4", "c")),
        _push("o/half", ("3", "b"), (None, "b")),
        # Five authors with one commit each: three make more than half.
        _push("o/even", *[(str(n), f"e{n}") for n in range(5)]),
        # The same sha by two authors is two commits.
        _push("o/pair", ("1", "a"), ("1", "A")),
        # Dropped: a bot among the authors, an unknown author, no commit, no repository.
        _push("o/bot", ("1", "ci-bot@x.example")),
        _push("o/unknown", ("1", None)),
        _push("o/none"),
        _push(None, ("1", "a")),
    ]
    found = repositories.repository_bus_factor(spark.createDataFrame(rows, EVENT))
    assert sorted(map(tuple, found.collect())) == [("o/even", 5, 5, 3), ("o/half", 4, 3, 1), ("o/pair", 2, 2, 1)]


def test_only_what_comes_after_the_first_watch_counts(spark):
    def event(actor, kind, time):
        return kind, (actor, "x"), ("o/p",), None, f"2024-01-08T{time}Z"

    rows = [
        event(1, "WatchEvent", "01:00:00"), event(1, "WatchEvent", "05:00:00"), event(1, "ForkEvent", "02:00:00"),
        event(2, "WatchEvent", "01:00:00"), event(2, "ForkEvent", "04:30:00"), event(2, "ForkEvent", "09:00:00"),
        event(3, "WatchEvent", "01:00:00"), event(3, "ForkEvent", "01:00:00"),
        event(4, "WatchEvent", "02:00:00"), event(4, "ForkEvent", "01:00:00"), event(4, "ForkEvent", "03:00:00"),
        event(5, "ForkEvent", "03:00:00"), event(None, "ForkEvent", "03:00:00"),
        event(1, "IssuesEvent", "01:00:00.5"), event(1, None, "03:00:00"), event(1, "PublicEvent", "25:00:00"),
    ]
    found = repositories.watcher_followups(spark.createDataFrame(rows, EVENT))
    assert sorted(map(tuple, found.collect())) == [("o/p", "ForkEvent", 2, 2.25), ("o/p", "IssuesEvent", 1, 0.5 / 3600)]


def test_medians_equal_sorted_lists(spark):
    draw = random.Random(5)
    groups = {f"g{size}-{top}": [draw.randint(-top, top) for _ in range(size)] for size in (1, 2, 3, 8, 501) for top in (0, 4, 1000)}
    rows = spark.createDataFrame([(key, value) for key, values in groups.items() for value in values], "k STRING, v BIGINT")
    found = {row.k: (row.rows_counted, row.median) for row in exact_medians(rows, ["k"], "v", 10).collect()}
    assert found == {key: (len(values), median(values)) for key, values in groups.items()}
