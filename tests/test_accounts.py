"""Sessions, retention and recommendations of accounts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from repopulse.jobs import analyses
from repopulse.operators import accounts, recommendations
from repopulse.sources.tables import repo_events
from tests.compare import assert_same_rows

CASES = {
    "actor_sessions": (analyses.actor_sessions, accounts.ACTOR_SESSIONS_SQL),
    "actor_retention": (analyses.actor_retention, accounts.ACTOR_RETENTION_SQL),
}


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, request, where, name):
    tables_dir = request.getfixturevalue(where)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _events(spark, rows):
    """Made-up watch events from (id, actor, project, time)."""
    schema = (
        "id STRING, type STRING, actor STRUCT<id: BIGINT, login: STRING>, repo STRUCT<name: STRING>, "
        "payload STRUCT<commits: ARRAY<STRUCT<author: STRUCT<email: STRING>>>>, created_at STRING"
    )
    return spark.createDataFrame(
        [(i, "WatchEvent", (actor, "x"), (f"o/{project}",), None, at) for i, actor, project, at in rows], schema
    )


def test_a_session_ends_after_more_than_the_gap(spark):
    day = "2024-01-08T"
    rows = [
        ("1", 7, "a", f"{day}23:40:00Z"), ("2", 7, "b", "2024-01-09T00:10:00Z"), ("2", 7, "b", "2024-01-09T00:10:00Z"),
        ("3", 7, "b", "2024-01-09T00:40:00.001Z"), ("4", 8, "a", f"{day}23:45:00Z"), ("5", 7, "a", "never"), ("6", None, "a", f"{day}00:00:00Z"),
    ]
    found = sorted((r.actor_id, r.events, r.projects) for r in accounts.actor_sessions(_events(spark, rows)).collect())
    assert found == [(7, 1, 1), (7, 2, 2), (8, 1, 1)]


def test_sessions_do_not_depend_on_order_or_repeats(spark, sf01):
    events = repo_events(spark, sf01)
    once = sorted(accounts.actor_sessions(events).collect())
    assert sorted(accounts.actor_sessions(events.union(events).orderBy("created_at")).collect()) == once


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_recommended_projects_are_new_and_ranked(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    found = recommendations.recommend_projects(repo_events(spark, tables_dir))
    watched = defaultdict(set)
    for row in recommendations.watched_projects(repo_events(spark, tables_dir)).collect():
        watched[row.actor_id].add(row.project_name)
    everything = set().union(*watched.values())
    lists = defaultdict(list)
    for row in sorted(found.rows.collect(), key=lambda row: (row.actor_id, row.place)):
        lists[row.actor_id].append(row)
    for actor, known in watched.items():
        rows = lists.pop(actor, [])
        assert [row.place for row in rows] == list(range(1, min(10, len(everything - known)) + 1))
        names = [row.project_name for row in rows]
        assert len(set(names)) == len(names) and set(names) <= everything - known
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert not lists


def test_recommendations_find_what_belongs_together(spark):
    # Made-up accounts, each watching projects of one of twenty groups, and a popular project for all.
    rows = []
    for actor in range(600):
        group = actor % 20
        for n in range(5):
            rows.append((f"{actor}-{n}", actor, f"g{group}-{(actor // 20 + n * 3) % 8}", f"2024-01-08T0{n}:00:00Z"))
    found = recommendations.recommend_projects(_events(spark, rows))
    assert found.link_weight > 0 and found.hits > 3 * found.popular_hits and found.hidden > 200


def test_recommendations_do_not_fall_behind_the_most_watched(spark, sf01):
    found = recommendations.recommend_projects(repo_events(spark, sf01.replace("sf0.01", "sf0.1")))
    assert found.hidden >= 500 and found.hits >= 0.9 * found.popular_hits
