"""Activity totals under any split of the deliveries, and the dashboard from landed lines."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from repopulse.jobs import files
from repopulse.operators.cleaning import clean_events
from repopulse.plans.result_rows import result_rows
from repopulse.schema import EVENT_DDL
from repopulse.sources import rollup, shards
from repopulse.sources.tables import read_table


def _tables(spark, tables_dir):
    return read_table(spark, tables_dir, "event_lines"), read_table(spark, tables_dir, "shard_deliveries")


def _fresh(spark, tables_dir, folder):
    files.delivered_events(spark, tables_dir).write.parquet(f"{folder}/delivered")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW delivered_events AS SELECT * FROM read_parquet('{folder}/delivered/*.parquet')")
    return Counter(con.execute(rollup.ACTIVITY_TOTALS_SQL).fetchall())


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_totals_are_the_same_however_the_runs_are_split(spark, request, tmp_path, where):
    tables_dir = request.getfixturevalue(where)
    lines, deliveries = _tables(spark, tables_dir)
    expected = _fresh(spark, tables_dir, tmp_path)
    times = [row.delivered_at for row in deliveries.orderBy("delivered_at").collect()]
    store = str(tmp_path / "store")
    applied = [
        rollup.apply_deliveries(spark, lines, deliveries, store, until=until)
        for until in (times[len(times) // 3], times[len(times) // 3], times[2 * len(times) // 3], None, None)
    ]
    assert sum(applied) == len(times) and applied[1] == applied[4] == 0
    assert Counter(tuple(row) for row in rollup.read_totals(spark, store).collect()) == expected
    at_once = files.incremental_activity_rollup(spark, tables_dir, str(tmp_path / "at-once"))
    assert Counter(tuple(row) for row in at_once.collect()) == expected


def _line(event_id, project):
    # A made-up event.
    return f'{{"id": "{event_id}", "type": "WatchEvent", "repo": {{"name": "o/{project}"}}, "payload": {{"commits": []}}, "created_at": "2024-01-08T01:00:00Z"}}'


def test_replacements_take_back_totals_in_any_order(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, 1, _line("1", "a")), (1, 2, _line("2", "a")), (2, 1, _line("1", "b")), (3, 1, _line("1", "c")), (3, 2, _line("1", "c")), (4, 1, _line("9", "d"))],
        "delivery_id BIGINT, line_no BIGINT, line STRING",
    )
    log = "delivery_id BIGINT, shard_file STRING, delivered_at TIMESTAMP, replaces_delivery_id BIGINT"
    # Delivery 3 replaces 2, which replaced 1; 5 is empty and replaces 4, which arrives after it.
    order = [(1, None), (2, 1), (3, 2), (5, 4), (4, None)]
    rows = [f"({i}, '2024-01-08-1.json.gz', timestamp'2024-01-08 0{at}:00:00', {replaces or 'null'})" for at, (i, replaces) in enumerate(order)]
    arrived = lambda n: spark.sql(f"SELECT * FROM VALUES {', '.join(rows[:n])} AS t(delivery_id, shard_file, delivered_at, replaces_delivery_id)").selectExpr(
        *[f"CAST({field.split()[0]} AS {field.split()[1]})" for field in log.split(", ")]
    )
    store, seen = str(tmp_path / "store"), []
    for n in range(1, 6):
        assert rollup.apply_deliveries(spark, lines, arrived(n), store) == 1
        seen.append([(row.project_name, row.events) for row in rollup.read_totals(spark, store).collect()])
    assert seen == [[("a", 2)], [("b", 1)], [("c", 2)], [("c", 2)], [("c", 2)]]


def test_a_stopped_run_leaves_no_trace(spark, sf01, tmp_path, monkeypatch):
    lines, deliveries = _tables(spark, sf01)
    store = str(tmp_path / "store")
    middle = deliveries.orderBy("delivered_at").collect()[20].delivered_at
    rollup.apply_deliveries(spark, lines, deliveries, store, until=middle)
    before = Counter(rollup.read_totals(spark, store).collect())
    with monkeypatch.context() as stop:
        # The log is written last; a run that is stopped there has written all the rest.
        stop.setattr(rollup, "LOG_SCHEMA", "turn INT")
        with pytest.raises(Exception):
            rollup.apply_deliveries(spark, lines, deliveries, store)
    assert Counter(rollup.read_totals(spark, store).collect()) == before
    rollup.apply_deliveries(spark, lines, deliveries, store)
    assert Counter(tuple(row) for row in rollup.read_totals(spark, store).collect()) == _fresh(spark, sf01, tmp_path)


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_landed_dashboard_equals_that_of_the_nested_layout(spark, request, tmp_path, where):
    tables_dir = request.getfixturevalue(where)
    landed = files.landed_dashboard(spark, tables_dir, str(tmp_path / "landed"))
    lines, deliveries = _tables(spark, tables_dir)
    current = shards.delivery_lines(lines, shards.current_deliveries(deliveries))
    nested = current.where(shards.is_one_object(current["line"])).selectExpr(f"from_json(line, '{EVENT_DDL}') AS e").select("e.*")
    rows = Counter(tuple(row) for row in landed.collect())
    assert rows == Counter(tuple(row) for row in result_rows(clean_events(nested)).collect())
    keys = [row[:4] for row in rows.elements()]
    assert len(set(keys)) == len(keys) and len({key[0] for key in keys}) == 6
