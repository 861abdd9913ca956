"""Reading and landing shard files written by the test."""

from __future__ import annotations

import gzip
import json
from collections import Counter

import pytest

from repopulse.sources import results, shards


def _event(event_id: str, created_at: str, **extra) -> str:
    # Made-up events for the test.
    record = {"id": event_id, "type": "WatchEvent", "repo": {"id": 1, "name": "a/x"}, "created_at": created_at}
    record.update(extra)
    return json.dumps(record, ensure_ascii=False)


FILES = {
    "2024-01-08-0.json.gz": [_event("1", "2024-01-08T00:10:00Z"), "", "not json", _event("2", "2024-01-07T23:59:00Z")],
    "2024-01-08-1.json.gz": [_event("3", "2024-01-08T01:00:00Z", payload={"size": "3"}), "   ", "[1,2,3]"],
    "2024-01-08-23.json.gz": [_event("4", "2024-01-08T23:30:00Z", repo={"id": 2, "name": "ü/ñ"}), "null"],
    "2024-01-09-0.json.gz": [_event("5", "2024-01-08T23:59:59Z"), _event("6", "2024-01-09T00:00:01Z")],
}


@pytest.fixture()
def shard_root(tmp_path):
    root = tmp_path / "shards"
    root.mkdir()
    for name, lines in FILES.items():
        with gzip.open(root / name, "wt", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    return str(root)


def test_read_events_gives_one_row_per_non_blank_line(spark, shard_root):
    rows = shards.read_events(spark, shard_root).collect()
    assert len(rows) == 9
    assert sum(r.id is None for r in rows) == 3
    three = next(r for r in rows if r.id == "3")
    assert three.payload_size is None and three.repo_name == "a/x"
    assert {r.repo_name for r in rows if r.id == "4"} == {"ü/ñ"}


def test_read_day_selects_by_file_name(spark, shard_root):
    ids = sorted(r.id for r in shards.read_day(spark, shard_root, "2024-01-08").collect() if r.id)
    assert ids == ["1", "2", "3", "4"]


def test_ingest_days_is_repeatable_and_keeps_other_days(spark, shard_root, tmp_path):
    table = str(tmp_path / "landed")
    first = Counter((r.id, str(r.shard_date)) for r in shards.ingest_days(spark, shard_root, ["2024-01-08", "2024-01-09"], table).collect())
    assert first == Counter({("1", "2024-01-08"): 1, ("2", "2024-01-08"): 1, ("3", "2024-01-08"): 1,
                             ("4", "2024-01-08"): 1, ("5", "2024-01-09"): 1, ("6", "2024-01-09"): 1})
    again = Counter((r.id, str(r.shard_date)) for r in shards.ingest_days(spark, shard_root, ["2024-01-09"], table).collect())
    assert again == first
    full = Counter((r.id, str(r.shard_date)) for r in shards.ingest_hourly_shards(spark, shard_root, table).collect())
    assert full == first


def test_materialize_keeps_the_stored_copy_until_refresh(spark, tmp_path):
    path = str(tmp_path / "stored")
    assert results.materialize(spark, spark.range(3), path).count() == 3
    assert results.materialize(spark, spark.range(5), path).count() == 3
    assert results.materialize(spark, spark.range(5), path, refresh=True).count() == 5


def test_non_string_values_in_string_fields_read_as_null(spark, tmp_path):
    # Made-up lines for the test: JSON numbers, booleans and objects where strings belong.
    path = tmp_path / "2024-01-08-5.json.gz"
    lines = [
        '{"id":5,"type":"WatchEvent","actor":{"id":1,"login":7},"repo":{"id":2,"name":{"x":1}},"created_at":"2024-01-08T05:00:00Z"}',
        '{"id":"6","type":true,"payload":{"size":2,"ref":3,"commits":[{"sha":1,"author":{"email":"a@x","name":false}},null]}}',
    ]
    with gzip.open(path, "wt", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    first, second = sorted(shards.read_events(spark, str(path)).collect(), key=lambda r: r.actor_id is None)
    assert (first.id, first.type, first.actor_id, first.actor_login, first.repo_id, first.repo_name) == (
        None, "WatchEvent", 1, None, 2, None
    )
    assert first.created_at == "2024-01-08T05:00:00Z"
    assert (second.id, second.type, second.payload_size, second.payload_ref) == ("6", None, 2, None)
    commit, missing = second.payload_commits
    assert (commit.sha, commit.author_email, commit.author_name) == (None, "a@x", None) and missing is None
