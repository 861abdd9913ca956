"""Results with nested columns, checked through their long forms and brute force."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest

from repopulse.jobs import batch
from repopulse.operators import cleaning, counts, ranking
from repopulse.plans import dashboard
from tests import brute
from tests.compare import duckdb_frame, rows_of


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(params=["sf01", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_top_watched_hourly_maps(spark, tables_dir):
    got = _rows(batch.top_watched_hourly(spark, tables_dir))
    cells = [
        (r["project_name"], h, n, r["total_watch_events"]) for r in got for h, n in r["hourly_watch_events"].items()
    ]
    expected = duckdb_frame(tables_dir, dashboard.TOP_WATCHED_CELLS_SQL)
    expected = expected[expected.hour.notna()]
    assert rows_of(pd.DataFrame(cells, columns=expected.columns)) == rows_of(expected)
    totals = [(r["total_watch_events"], r["project_name"]) for r in got]
    assert totals == sorted(totals, key=lambda t: (-t[0], t[1].encode("utf-8")))
    assert len(got) == min(20, len(_rows(batch.project_hour_maps(spark, tables_dir))))


def test_project_hour_maps(spark, tables_dir):
    got = _rows(batch.project_hour_maps(spark, tables_dir))
    cells = duckdb_frame(tables_dir, counts.WATCH_COUNT_BY_PROJECT_HOUR_SQL)
    named = cells[cells.project_name.notna()]
    expected_maps = {}
    for p, h, n in named.itertuples(index=False):
        if not pd.isna(h):
            expected_maps.setdefault(p, {})[int(h)] = int(n)
    expected_totals = named.groupby("project_name").hourly_watch_events.sum().to_dict()
    assert {r["project_name"]: r["total_watch_events"] for r in got} == expected_totals
    assert {r["project_name"]: r["hourly_watch_events"] for r in got if r["hourly_watch_events"]} == expected_maps


def test_top_projects_by_hour(spark, tables_dir):
    got = _rows(batch.top_projects_by_hour(spark, tables_dir))
    long = duckdb_frame(tables_dir, ranking.TOP_K_IN_HOUR_SQL)
    expected = Counter((None if pd.isna(h) else int(h), None if pd.isna(p) else p, int(n)) for h, p, n, _ in long.itertuples(index=False))
    flat = Counter((r["hour"], e["project_name"], e["event_count"]) for r in got for e in r["projects"])
    assert flat == expected
    for r in got:
        values = [e["event_count"] for e in r["projects"]]
        assert values == sorted(values, reverse=True)
    hours = [r["hour"] for r in got]
    assert hours == sorted(hours, key=lambda h: -1 if h is None else h)


def test_hourly_overview(spark, tables_dir):
    overview = _rows(batch.hourly_overview(spark, tables_dir))
    per_hour = {r["hour"]: r["total_events"] for r in _rows(batch.events_per_hour(spark, tables_dir))}
    boards = {r["hour"]: r["projects"] for r in _rows(batch.top_projects_by_hour(spark, tables_dir))}
    assert {r["hour"]: r["total_events"] for r in overview} == per_hour
    for r in overview:
        if r["hour"] is None:
            assert r["projects"] is None
        else:
            assert Counter(map(repr, r["projects"])) == Counter(map(repr, boards[r["hour"]]))


def test_events_series(spark, tables_dir):
    (row,) = _rows(batch.events_series(spark, tables_dir))
    assert row["id"] == "Events"
    expected = [(r["hour"], r["total_events"]) for r in _rows(batch.events_per_hour(spark, tables_dir))]
    assert [(p["x"], p["y"]) for p in row["data"]] == expected


def test_drop_bot_pushes_keeps_whole_rows(spark, tables_dir):
    got = batch.drop_bot_pushes(spark, tables_dir)
    expected = duckdb_frame(
        tables_dir,
        f"SELECT id, shard_file, payload.size AS payload_size, len(payload.commits) AS n "
        f"FROM ({cleaning.EVENTS_SQL}) e WHERE {cleaning.SURVIVES_SQL}",
    )
    rows = [(r.id, r.shard_file, r.payload_size, None if r.payload_commits is None else len(r.payload_commits)) for r in got.collect()]
    assert Counter(map(repr, rows)) == Counter(map(repr, rows_of(expected)))


def test_dedupe_keeps_earliest_shard(spark, tables_dir):
    events = brute.table(tables_dir, "repo_events")

    def shard_key(name):
        m = re.match(r"(\d{4}-\d{2}-\d{2})-(\d+)\.json\.gz$", name)
        return (m.group(1), int(m.group(2)))

    best = events.assign(k=events.shard_file.map(shard_key)).groupby("id").k.min()
    got = batch.dedupe_events(spark, tables_dir).select("id", "shard_file").collect()
    assert len(got) == len(best) == len({r.id for r in got})
    assert all(shard_key(r.shard_file) == best[r.id] for r in got)


def test_flat_layout_gives_the_same_results(spark, tables_dir):
    """Operators read the landed (flat) layout the same way as the nested one."""
    from repopulse.functions import flatten_event
    from repopulse.sources.tables import repo_events

    nested = repo_events(spark, tables_dir)
    flat = flatten_event(nested, "shard_file")
    assert "repo_name" in flat.columns and "repo" not in flat.columns
    for build in [cleaning.clean_events, counts.commit_counts_by_author, counts.watchers_per_project, counts.late_event_lag]:
        assert Counter(map(tuple, build(flat).collect())) == Counter(map(tuple, build(nested).collect()))
