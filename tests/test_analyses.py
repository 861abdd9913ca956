"""Approximate, learned, graph and trend analyses against exact or brute-force versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from repopulse.jobs import analyses, batch
from repopulse.operators import approx, bot_authors, cleaning, components, trends
from repopulse.sources import results
from repopulse.sources.tables import repo_events


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_sampled_profile_is_exact_with_full_sample(spark, sf01):
    exact = {r["hour"]: r["total_events"] for r in _rows(batch.events_per_hour(spark, sf01))}
    full = approx.approx_events_per_hour_sampled(repo_events(spark, sf01), fraction=1.0)
    assert {r["hour"]: r["total_events_estimate"] for r in _rows(full)} == exact


def test_sampled_profile_error_on_large_hours(spark):
    from tests.conftest import data_root

    sf = str(data_root() / "sf0.1")
    exact = {r["hour"]: r["total_events"] for r in _rows(batch.events_per_hour(spark, sf))}
    estimate = {r["hour"]: r["total_events_estimate"] for r in _rows(analyses.approx_events_per_hour_sampled(spark, sf))}
    large = [h for h, c in exact.items() if c >= 2000]
    assert large
    for hour in large:
        assert abs(estimate[hour] - exact[hour]) <= 0.2 * exact[hour]


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_hourly_quantiles_rank_bound(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    cells = defaultdict(list)
    for r in _rows(batch.count_by_project_hour(spark, tables_dir)):
        cells[r["hour"]].append(r["event_count"])
    got = {r["hour"]: r for r in _rows(analyses.approx_hourly_count_quantiles(spark, tables_dir))}
    assert set(got) == set(cells)
    for hour, values in cells.items():
        values.sort()
        n = len(values)
        assert got[hour]["projects"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got[hour][column]]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_heavy_hitters_bounds(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    exact = {r["project_name"]: r["watch_events"] for r in _rows(batch.watch_count_by_project(spark, tables_dir))}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = {r["project_name"]: r["watch_events_estimate"] for r in _rows(analyses.approx_top_watched(spark, tables_dir))}
    assert len(got) <= 20
    for project, estimate in got.items():
        assert abs(estimate - exact[project]) <= 0.001 * total
    assert {p for p, c in exact.items() if c > c20 + 0.002 * total} <= set(got)


def test_heavy_hitters_with_few_tracked_stay_within_bound(spark, sf01):
    clean = cleaning.clean_events(repo_events(spark, sf01)).repartition(8)
    exact = {r["project_name"]: r["watch_events"] for r in _rows(batch.watch_count_by_project(spark, sf01))}
    total = sum(exact.values())
    got = _rows(approx.approx_top_watched(clean, n=20, tracked=64))
    for r in got:
        assert abs(exact[r["project_name"]] - r["watch_events_estimate"]) <= 3.5 * total / 64


def test_approx_watchers_bound(spark, odd_dir):
    exact = {r["project_name"]: r for r in _rows(batch.watchers_per_project(spark, odd_dir))}
    got = _rows(analyses.approx_watchers_per_project(spark, odd_dir))
    assert len(got) == len(exact)
    for r in got:
        w = exact[r["project_name"]]["watchers"]
        assert abs(r["watchers_estimate"] - w) <= 0.05 * w + 2
        assert r["watch_events"] == exact[r["project_name"]]["watch_events"]


def test_bot_author_classifier_held_out_quality(spark, sf01):
    model = analyses.bot_author_model(spark, sf01)
    heldout = model.heldout.toPandas()
    assert (heldout.label == 1.0).sum() >= 1 and (heldout.label == 0.0).sum() >= 1
    assert model.balanced_accuracy() >= 0.85
    assert model.balanced_accuracy(0.02) >= model.balanced_accuracy()

    scores = model.scores.toPandas()
    assert scores.email.is_unique
    assert scores.bot_score.between(0, 1).all()
    assert (scores.is_bot == (scores.bot_score >= 0.5)).all()
    emails = {r["email"] for r in _rows(batch.bot_email_matches(spark, sf01))}
    assert set(scores.email) == emails


def test_doubtful_verdicts_are_left_out_where_they_raise_accuracy_most(spark):
    # Made-up held-out emails: 4 bots, one taken for a person, and 46 people, two taken for bots.
    rows = [(1.0, i > 0) for i in range(4)] + [(0.0, i < 2) for i in range(46)]
    result = bot_authors.ClassifierResult(None, spark.createDataFrame(rows, "label DOUBLE, is_bot BOOLEAN"))
    assert result.balanced_accuracy() == pytest.approx((3 / 4 + 44 / 46) / 2)
    assert result.balanced_accuracy(0.02) == pytest.approx((1 + 44 / 46) / 2)
    assert result.balanced_accuracy(0.06) == pytest.approx(1)


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for actor, project in edges:
        a, p = find(("a", actor)), find(("p", project))
        if a != p:
            parent[a] = p
    groups = defaultdict(list)
    for actor, project in edges:
        groups[find(("p", project))].append(project)
    out = {}
    for members in groups.values():
        names = sorted(set(members), key=lambda s: s.encode("utf-8"))
        for name in names:
            out[name] = (names[0], len(names))
    return out


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_components_match_union_find(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    edges = [(r["actor_id"], r["project_name"]) for r in _rows(components.activity_edges(repo_events(spark, tables_dir)))]
    got = {r["project_name"]: (r["component"], r["projects_in_component"]) for r in _rows(analyses.actor_project_components(spark, tables_dir))}
    assert got == _union_find_components(edges)


def test_components_on_a_chain(spark):
    # Made-up links: a chain p1 - a1 - p2 - a2 - p3 and a separate pair.
    edges = spark.createDataFrame(
        [(1, "p3"), (1, "p2"), (2, "p2"), (2, "p1"), (3, "z"), (3, "y")], "actor_id BIGINT, project_name STRING"
    )
    got = {r["project_name"]: (r["component"], r["projects_in_component"]) for r in _rows(components.project_components(edges))}
    assert got == {"p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3), "y": ("y", 2), "z": ("y", 2)}


def _series(spark, tables_dir):
    return _rows(trends.project_hourly_series(repo_events(spark, tables_dir)))


def test_forecast_is_seasonal_average(spark, sf01):
    series = pd.DataFrame(_series(spark, sf01))
    end = series.event_hour.max()
    recent = series[series.event_hour > end - pd.Timedelta(hours=7 * 24)]
    expected = recent.assign(h=recent.event_hour.dt.hour).groupby(["project_name", "h"]).events.sum() / 7.0
    got = pd.DataFrame(_rows(analyses.hourly_volume_forecast(spark, sf01)))
    assert got.groupby("project_name").size().eq(24).all()
    assert set(got.project_name) == set(recent.project_name)
    assert (got.forecast_hour > end).all()
    for row in got.itertuples():
        assert math.isclose(row.forecast_events, expected.get((row.project_name, row.hour), 0.0), abs_tol=1e-9)


def test_anomalies_match_pandas(spark, sf01):
    series = pd.DataFrame(_series(spark, sf01))
    flagged = set()
    for project, group in series.groupby("project_name"):
        span = (group.event_hour.max() - group.event_hour.min()) / pd.Timedelta(hours=1) + 1
        mean = group.events.sum() / span
        std = math.sqrt(max((group.events**2).sum() / span - mean * mean, 0.0))
        for row in group.itertuples():
            if std > 0 and row.events >= 5 and (row.events - mean) / std >= 3.0:
                flagged.add((project, row.event_hour))
    got = {(r["project_name"], pd.Timestamp(r["event_hour"])) for r in _rows(analyses.project_activity_anomalies(spark, sf01))}
    assert got == flagged


def test_stored_results_are_reused_until_refresh(spark, sf01, tmp_path):
    store = str(tmp_path / "store")
    events = repo_events(spark, sf01)
    first = {r["result"]: r["rows"] for r in _rows(results.store_results(spark, cleaning.clean_events(events), store))}
    assert first == {name: results.DASHBOARD_RESULTS[name](cleaning.clean_events(events)).count() for name in first}
    fewer = cleaning.clean_events(events.where(F.col("type") != "WatchEvent"))
    kept = {r["result"]: r["rows"] for r in _rows(results.store_results(spark, fewer, store))}
    assert kept == first
    refreshed = {r["result"]: r["rows"] for r in _rows(results.store_results(spark, fewer, store, refresh=True))}
    assert refreshed["top_watched"] == 0 and refreshed["watch_heatmap"] == 0
    assert refreshed["events_per_hour"] == first["events_per_hour"]


def test_json_export_round_trip(spark, odd_dir, tmp_path):
    clean = cleaning.clean_events(repo_events(spark, odd_dir))
    exported = _rows(results.export_json(spark, clean, str(tmp_path / "export")))
    by_result = defaultdict(list)
    for r in exported:
        by_result[r["result"]].append(json.loads(r["line"]))
    for name in results.SERVICE_RESULTS:
        frame = results.DASHBOARD_RESULTS[name](clean)
        records = by_result[name]
        assert all(list(rec) == frame.columns for rec in records)
        expected = [json.loads(json.dumps(r.asDict(recursive=True), default=str)) for r in frame.collect()]
        if name == "top_watched_hourly":
            expected = [{**e, "hourly_watch_events": {str(k): v for k, v in e["hourly_watch_events"].items()}} for e in expected]
        assert Counter(json.dumps(r, sort_keys=True) for r in records) == Counter(
            json.dumps(r, sort_keys=True) for r in expected
        )
    assert any(rec["project_name"] is None for rec in by_result["top_watched"])


@pytest.mark.parametrize("at_once", [components.LINKS_AT_ONCE, 5])
def test_components_on_a_long_chain(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    # Made-up links: projects c00 .. c39 chained through one actor per neighbouring pair,
    # listed from the far end so that the smallest name has to travel the whole chain.
    names = [f"c{i:02d}" for i in range(40)]
    links = [(i, names[i]) for i in range(39)] + [(i, names[i + 1]) for i in range(39)]
    edges = spark.createDataFrame(links[::-1], "actor_id BIGINT, project_name STRING")
    got = {r["project_name"]: (r["component"], r["projects_in_component"]) for r in _rows(components.project_components(edges))}
    assert got == {name: ("c00", 40) for name in names}


def test_only_missing_results_are_computed(spark, sf01, tmp_path):
    store = str(tmp_path / "store")
    events = repo_events(spark, sf01)
    full = cleaning.clean_events(events)
    results.store_results(spark, full, store, names=["top_watched"])
    fewer = cleaning.clean_events(events.where(F.col("type") != "WatchEvent"))
    rows = {r["result"]: r["rows"] for r in _rows(results.store_results(spark, fewer, store))}
    assert rows["top_watched"] == 20
    assert rows["watch_heatmap"] == 0 and rows["top_watched_hourly"] == 0
    assert rows["events_per_hour"] == dashboard_rows(fewer)


def dashboard_rows(clean):
    from repopulse.plans import dashboard

    return dashboard.events_per_hour(clean).count()


@pytest.mark.parametrize("at_once", [components.LINKS_AT_ONCE, 5])
def test_components_on_a_chain_in_a_hard_order(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    # Made-up links: the smallest name next to the largest, then downwards.
    names = [f"c{i:03d}" for i in [0, *range(299, 0, -1)]]
    links = [(i, names[i + side]) for i in range(299) for side in (0, 1)]
    edges = spark.createDataFrame(links, "actor_id BIGINT, project_name STRING")
    got = {r["project_name"]: (r["component"], r["projects_in_component"]) for r in _rows(components.project_components(edges))}
    assert got == {name: ("c000", 300) for name in names}


def _watch_events(spark, times):
    # Made-up events for the test.
    return spark.createDataFrame(
        [(str(i), "WatchEvent", "a/b", at, shard) for i, (at, shard) in enumerate(times)],
        "id STRING, type STRING, name STRING, created_at STRING, shard_file STRING",
    ).selectExpr(
        "id", "type", "named_struct('id', 1L, 'login', 'x') actor", "named_struct('name', name) repo", "created_at", "shard_file",
        "named_struct('commits', cast(null as array<struct<sha:string,author:struct<email:string,name:string>>>)) payload",
    )


def test_a_project_active_in_one_hour_has_no_anomalies(spark):
    events = _watch_events(spark, [("2024-01-08T01:00:00Z", "2024-01-08-1.json.gz")] * 6)
    assert _rows(trends.project_activity_anomalies(events)) == []


def test_forecast_ignores_events_from_the_future(spark):
    shard = "2024-01-08-1.json.gz"
    events = _watch_events(spark, [("2024-01-08T01:00:00Z", shard), ("2099-01-01T00:00:00Z", shard)])
    got = _rows(trends.hourly_volume_forecast(events))
    assert len(got) == 24 and {r["forecast_hour"].year for r in got} == {2024}
    assert sum(r["forecast_events"] for r in got) == pytest.approx(1 / 7)


def test_results_recover_from_a_stopped_write(spark, sf01, tmp_path):
    (tmp_path / "top_watched" / "_temporary").mkdir(parents=True)
    stored = _rows(results.store_results(spark, cleaning.clean_events(repo_events(spark, sf01)), str(tmp_path)))
    assert len(stored) == 6 and all(r["rows"] for r in stored)


FOR_DAY = ["top_projects_by_hour", "top_watched_hourly", "hourly_overview", "watch_heatmap"]


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_day_results_equal_results_over_that_days_rows(spark, request, where, tmp_path):
    tables_dir = request.getfixturevalue(where)
    duckdb.sql(
        f"COPY (SELECT * FROM '{tables_dir}/repo_events.parquet' WHERE shard_file LIKE '{batch.DEFAULT_DAY}-%')"
        f" TO '{tmp_path}/repo_events.parquet'"
    )
    for name in FOR_DAY:
        assert _rows(getattr(batch, f"{name}_for_day")(spark, tables_dir)) == _rows(getattr(batch, name)(spark, str(tmp_path)))


def test_anomalies_do_not_depend_on_a_wrong_clock(spark):
    # Made-up events: one in most hours, six in one of them, and one from the year 2099.
    day = [(f"2024-01-08T{hour:02d}:00:00Z", "2024-01-09-0.json.gz") for hour in range(24)]
    events = day + [("2024-01-08T12:30:00Z", "2024-01-08-12.json.gz")] * 5
    flagged = _rows(trends.project_activity_anomalies(_watch_events(spark, events)))
    assert [row["events"] for row in flagged] == [6]
    future = [("2099-01-01T00:00:00Z", "2024-01-08-12.json.gz")]
    assert _rows(trends.project_activity_anomalies(_watch_events(spark, events + future))) == flagged
