"""The activity dashboard's results and the tables derived from them.

* ``events_per_hour`` — clean events per hour of day.
* ``top_watched`` — the projects with the most watch events.
* ``top_watched_hourly`` — totals and sparse hour maps of the most-watched named projects.
* ``top_projects_by_hour`` — each hour's top-k project leaderboard, ties kept.
* ``hourly_overview`` — each hour's volume beside its leaderboard.
* ``watch_heatmap`` — zero-filled, scaled and coloured cells of the first shown projects.

Per-project hour profiles are built in one aggregation: a project's 24 hourly
counts are conditional counts (``count_if(hour = h)``) computed in the same
``groupBy`` as its total. Spark combines them on the map side, so the profile
needs one shuffle by project and no join back to the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import heat_color, intensity
from repopulse.operators.cleaning import CLEAN_EVENTS_SQL, WATCH_EVENT, filter_event_type
from repopulse.operators.counts import count_by_hour, count_by_project_hour, watch_count_by_project
from repopulse.operators.ranking import top_k_in_hour, top_n

HOURS_PER_DAY = 24


def _by_hour() -> Column:
    return F.col("hour").asc_nulls_first()


def _by_total() -> list[Column]:
    return [F.col("total_watch_events").desc(), F.col("project_name").asc()]


def _sorted_small(df: DataFrame, *order: Column) -> DataFrame:
    """Sort a result with a fixed small bound (hours of the day, or the cells of a
    top-n cut) in a single partition. A global ``orderBy`` would add a sampling job for the
    range bounds of at most 25 rows; ``coalesce(1)`` would pull the aggregation
    that produces them into one task. ``repartition(1)`` moves only the final
    rows."""
    return df.repartition(1).sortWithinPartitions(*order)


def select_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep and rename columns for display: ``mapping`` is {existing name: shown name}."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def events_per_hour(clean: DataFrame) -> DataFrame:
    """(hour int, total_events bigint), hour ascending with NULL first."""
    return _sorted_small(count_by_hour(clean), _by_hour())


def top_watched(clean: DataFrame, n: int = 20) -> DataFrame:
    """(project_name, watch_events): the n projects with the most watch events.

    The NULL project is a group of its own and can take a place. Ties at the cut
    are broken by name, NULL first.
    """
    counts = watch_count_by_project(clean)
    return top_n(counts, n, F.col("watch_events").desc(), F.col("project_name").asc_nulls_first())


def project_hour_profiles(clean: DataFrame, event_type: str = WATCH_EVENT) -> DataFrame:
    """One row per named project: its total, its 24 hourly counts and its NULL-hour count.

    Columns: project_name, total_watch_events, cells (array of 24 bigint, index =
    hour), null_hour_events.
    """
    named = filter_event_type(clean, event_type).where(F.col("project_name").isNotNull())
    hour = F.col("hour")
    return named.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("total_watch_events"),
        F.array(*[F.count_if(hour == h) for h in range(HOURS_PER_DAY)]).alias("cells"),
        F.count_if(hour.isNull()).alias("null_hour_events"),
    )


def _hour_map(cells: Column) -> Column:
    """Sparse map<int, bigint> of the non-zero hourly cells."""
    entries = F.transform(cells, lambda n, h: F.struct(h.alias("hour"), n.alias("n")))
    return F.map_from_entries(F.filter(entries, lambda e: e["n"] > 0))


def _top_profiles(clean: DataFrame, n: int) -> DataFrame:
    return top_n(project_hour_profiles(clean), n, *_by_total())


def project_hour_maps(clean: DataFrame) -> DataFrame:
    """(project_name, total_watch_events, hourly_watch_events map<int,bigint>) for every
    named watched project. The total includes NULL-hour events; the map leaves them out."""
    return project_hour_profiles(clean).select(
        "project_name", "total_watch_events", _hour_map(F.col("cells")).alias("hourly_watch_events")
    )


def top_watched_hourly(clean: DataFrame, n: int = 20) -> DataFrame:
    """The n named projects with the most watch events, by total descending then name,
    with their sparse hour maps. The NULL project is removed before the cut."""
    return _top_profiles(clean, n).select(
        "project_name", "total_watch_events", _hour_map(F.col("cells")).alias("hourly_watch_events")
    )


def max_watch_cell(clean: DataFrame, n: int = 20) -> DataFrame:
    """One row: the largest hourly count among the top n named projects, 0 when there is none."""
    return _top_profiles(clean, n).agg(
        F.coalesce(F.max(F.array_max("cells")), F.lit(0).cast("bigint")).alias("max_cell")
    )


def watch_hour_pivot(clean: DataFrame, n: int = 20) -> DataFrame:
    """Wide matrix: one row per top-n project, columns hr_0 .. hr_23 (0 when empty)."""
    cells = F.col("cells")
    return _top_profiles(clean, n).select(
        "project_name", *[cells[h].alias(f"hr_{h}") for h in range(HOURS_PER_DAY)]
    )


def _nonempty_cells(profiles: DataFrame) -> DataFrame:
    """Long form of profiles: one row per non-empty hour, plus the NULL hour when it has events."""
    hours = F.transform(
        F.col("cells"), lambda n, h: F.struct(h.alias("hour"), n.alias("hourly_watch_events"))
    )
    null_hour = F.struct(F.lit(None).cast("int").alias("hour"), F.col("null_hour_events").alias("hourly_watch_events"))
    cells = F.filter(F.concat(hours, F.array(null_hour)), lambda c: c["hourly_watch_events"] > 0)
    return profiles.select("project_name", "total_watch_events", F.inline(cells)).select(
        "project_name", "hour", "hourly_watch_events", "total_watch_events"
    )


def watch_cells_with_totals(clean: DataFrame) -> DataFrame:
    """Every named project's non-empty hourly watch cells (NULL hour included) beside the
    project's total; sorted by total descending, project, then hour with NULL first."""
    return _nonempty_cells(project_hour_profiles(clean)).orderBy(*_by_total(), _by_hour())


def top_watched_cells(clean: DataFrame, n: int = 20) -> DataFrame:
    """The hourly watch cells of the n named projects with the largest totals, in that order."""
    return _sorted_small(_nonempty_cells(_top_profiles(clean, n)), *_by_total(), _by_hour())


def _dense(profiles: DataFrame, *keep: str) -> DataFrame:
    return profiles.select(
        "project_name", *keep, F.posexplode("cells").alias("hour", "watch_events")
    ).withColumn("hour", F.col("hour").cast("int"))


def dense_watch_grid(clean: DataFrame) -> DataFrame:
    """(project_name, hour, watch_events): 24 rows per named watched project, zeros filled."""
    return _dense(project_hour_profiles(clean)).select("project_name", "hour", "watch_events")


def _scaled(cells: DataFrame, max_count: Column) -> DataFrame:
    n = F.col("watch_events")
    return cells.select(
        "project_name",
        "hour",
        "watch_events",
        intensity(n, max_count).alias("intensity"),
        heat_color(n, max_count).alias("color"),
    )


def watch_cell_colors(clean: DataFrame) -> DataFrame:
    """The dense grid scaled against its largest cell and coloured.

    The largest cell is a scalar subquery, evaluated once and inlined as a
    value, so no row of the grid is joined or moved for it.
    """
    grid = dense_watch_grid(clean)
    max_cell = grid.agg(F.coalesce(F.max("watch_events"), F.lit(0).cast("bigint"))).scalar()
    return _scaled(grid, max_cell)


def watch_heatmap(clean: DataFrame, n: int = 20, show: int = 10) -> DataFrame:
    """Heatmap cells of the first ``show`` of the n most-watched named projects.

    The scale maximum covers all n projects, not only the shown ones. After the
    top-n cut at most n rows remain, so the two windows below run over a
    bounded single partition.
    """
    top = _top_profiles(clean, n)
    everything = Window.partitionBy(F.lit(0))
    ranked = top.select(
        "project_name",
        "cells",
        F.row_number().over(everything.orderBy(*_by_total())).alias("place"),
        F.max(F.array_max("cells")).over(everything).alias("max_cell"),
    )
    shown = _dense(ranked.where(F.col("place") <= F.lit(show)), "place", "max_cell")
    return _scaled(_sorted_small(shown, F.col("place"), F.col("hour")), F.col("max_cell"))


def top_projects_by_hour_long(clean: DataFrame, k: int = 10) -> DataFrame:
    """Long form of the hourly leaderboards: (hour, project_name, event_count, rank)."""
    return top_k_in_hour(count_by_project_hour(clean), k)


def _leaderboards(top_k: DataFrame) -> DataFrame:
    ranked = F.sort_array(F.collect_list(F.struct("rank", "project_name", "event_count")))
    entries = F.transform(
        ranked, lambda e: F.struct(e["project_name"].alias("project_name"), e["event_count"].alias("event_count"))
    )
    return top_k.groupBy("hour").agg(entries.alias("projects"))


def top_projects_by_hour(clean: DataFrame, k: int = 10) -> DataFrame:
    """(hour, projects array<struct<project_name, event_count>>): every project ranked at
    most k in its hour, by count descending (ties by name); hour ascending, NULL first.

    A leaderboard holds k entries plus the ties at its last rank; the long form
    ``top_projects_by_hour_long`` is the shape to use when ties may be numerous.
    """
    return _sorted_small(_leaderboards(top_projects_by_hour_long(clean, k)), _by_hour())


def hourly_overview(clean: DataFrame, k: int = 10) -> DataFrame:
    """(hour, total_events, projects): each hour's volume with its leaderboard.

    Both come from the same (project, hour) counts: per-hour totals and
    per-hour leaderboards (at most 25 rows each) are unioned and regrouped by
    hour, so Spark computes the counts' shuffle once and reuses it for both
    branches. A join on hour would not: it pushes an inferred ``hour IS NOT
    NULL`` filter into one branch, which makes the branches differ. A NULL hour
    keeps its total and gets no leaderboard.
    """
    counts = count_by_project_hour(clean)
    no_board = F.lit(None).cast("array<struct<project_name:string,event_count:bigint>>")
    totals = counts.groupBy("hour").agg(F.sum("event_count").alias("total_events")).select(
        "hour", "total_events", no_board.alias("projects")
    )
    boards = _leaderboards(top_k_in_hour(counts, k)).select(
        "hour", F.lit(None).cast("bigint").alias("total_events"), "projects"
    )
    merged = totals.unionByName(boards).groupBy("hour").agg(
        F.max("total_events").alias("total_events"), F.first("projects", ignorenulls=True).alias("projects")
    )
    overview = merged.select(
        "hour", "total_events", F.when(F.col("hour").isNotNull(), F.col("projects")).alias("projects")
    )
    return _sorted_small(overview, _by_hour())


def events_series(clean: DataFrame, name: str = "Events") -> DataFrame:
    """One row (id, data array<struct<x int, y bigint>>): the hourly counts as chart points,
    x ascending with NULL first."""
    points = select_fields(count_by_hour(clean), {"hour": "x", "total_events": "y"}).select(F.struct("x", "y").alias("p"))
    return points.agg(F.sort_array(F.collect_list("p")).alias("data")).select(F.lit(name).alias("id"), "data")


def top_watched_view(clean: DataFrame, n: int = 20) -> DataFrame:
    """(place, project_name, watch_events): the first n rows of ``top_watched``, numbered.

    ``top_watched`` holds at most 20 rows, so the numbering window is bounded.
    """
    ranking = top_watched(clean)
    order = Window.partitionBy(F.lit(0)).orderBy(
        F.col("watch_events").desc(), F.col("project_name").asc_nulls_first()
    )
    return (
        ranking.select(F.row_number().over(order).alias("place"), "project_name", "watch_events")
        .where(F.col("place") <= F.lit(n))
        .orderBy("place")
    )


# Equivalent SQL (DuckDB, over a view ``repo_events``) stating the same results.

_CLEAN = f"WITH clean AS ({CLEAN_EVENTS_SQL}) "
_NAMED_TOTALS = (
    "totals AS (SELECT project_name, count(*) AS total_watch_events FROM clean "
    "WHERE type = 'WatchEvent' AND project_name IS NOT NULL GROUP BY project_name), "
    "cells AS (SELECT project_name, hour, count(*) AS watch_events FROM clean "
    "WHERE type = 'WatchEvent' AND project_name IS NOT NULL GROUP BY project_name, hour), "
    "top AS (SELECT * FROM totals ORDER BY total_watch_events DESC, project_name ASC LIMIT 20), "
    "hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) "
)
# Heat colour of `watch_events` against `m`, three stops, rounded half up.
_COLOR_SQL = (
    "CASE WHEN watch_events = 0 THEN 'rgba(247, 247, 247, 1)' ELSE format('rgba({}, {}, {}, 1)', "
    + ", ".join(
        f"CAST(floor(s{c}[lo + 1] + (s{c}[hi + 1] - s{c}[lo + 1]) * (t - lo) + 0.5) AS BIGINT)" for c in "rgb"
    )
    + ") END"
)
_SCALE_SQL = (
    "SELECT project_name, hour, watch_events, intensity, "
    + _COLOR_SQL
    + " AS color FROM (SELECT *, CAST(floor(t) AS INTEGER) AS lo, CAST(ceil(t) AS INTEGER) AS hi, "
    "[102.0::DOUBLE, 255.0, 33.0] AS sr, [187.0::DOUBLE, 167.0, 150.0] AS sg, [106.0::DOUBLE, 38.0, 243.0] AS sb "
    "FROM (SELECT *, intensity * 2 AS t FROM (SELECT *, CASE WHEN m = 0 THEN 0.0 "
    "ELSE CAST(watch_events AS DOUBLE) / CAST(m AS DOUBLE) END AS intensity FROM scaled_input) a) b) c"
)

EVENTS_PER_HOUR_SQL = (
    _CLEAN + "SELECT hour, count(*) AS total_events FROM clean GROUP BY hour ORDER BY hour ASC NULLS FIRST"
)
EVENTS_PER_HOUR_FOR_DAY_SQL = (
    f"WITH clean AS ({CLEAN_EVENTS_SQL} AND starts_with(shard_file, '2024-01-08-')) "
    "SELECT hour, count(*) AS total_events FROM clean GROUP BY hour ORDER BY hour ASC NULLS FIRST"
)
TOP_WATCHED_SQL = (
    _CLEAN + "SELECT project_name, count(*) AS watch_events FROM clean WHERE type = 'WatchEvent' "
    "GROUP BY project_name ORDER BY watch_events DESC, project_name ASC NULLS FIRST LIMIT 20"
)
TOP_WATCHED_FOR_DAY_SQL = (
    f"WITH clean AS ({CLEAN_EVENTS_SQL} AND starts_with(shard_file, '2024-01-08-')) "
    "SELECT project_name, count(*) AS watch_events FROM clean WHERE type = 'WatchEvent' "
    "GROUP BY project_name ORDER BY watch_events DESC, project_name ASC NULLS FIRST LIMIT 20"
)
TOP_WATCHED_VIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY watch_events DESC, project_name ASC NULLS FIRST) AS INTEGER) AS place, "
    f"project_name, watch_events FROM ({TOP_WATCHED_SQL}) t"
)
MAX_WATCH_CELL_SQL = (
    _CLEAN + ", " + _NAMED_TOTALS + "SELECT COALESCE(max(c.watch_events), 0) AS max_cell "
    "FROM cells c JOIN top USING (project_name) WHERE c.hour IS NOT NULL"
)
WATCH_HOUR_PIVOT_SQL = (
    _CLEAN + ", " + _NAMED_TOTALS + "SELECT top.project_name, "
    + ", ".join(
        f"CAST(COALESCE(sum(c.watch_events) FILTER (WHERE c.hour = {h}), 0) AS BIGINT) AS hr_{h}" for h in range(24)
    )
    + " FROM top LEFT JOIN cells c USING (project_name) GROUP BY top.project_name"
)
WATCH_CELLS_WITH_TOTALS_SQL = (
    _CLEAN + ", " + _NAMED_TOTALS + "SELECT project_name, hour, watch_events AS hourly_watch_events, total_watch_events "
    "FROM cells JOIN totals USING (project_name) "
    "ORDER BY total_watch_events DESC, project_name ASC, hour ASC NULLS FIRST"
)
TOP_WATCHED_CELLS_SQL = (
    _CLEAN + ", " + _NAMED_TOTALS + "SELECT project_name, hour, watch_events AS hourly_watch_events, total_watch_events "
    "FROM cells JOIN top USING (project_name) "
    "ORDER BY total_watch_events DESC, project_name ASC, hour ASC NULLS FIRST"
)
_DENSE = (
    "dense AS (SELECT t.project_name, h.hour, COALESCE(c.watch_events, 0) AS watch_events "
    "FROM totals t CROSS JOIN hours h LEFT JOIN cells c ON c.project_name = t.project_name AND c.hour = h.hour) "
)
DENSE_WATCH_GRID_SQL = _CLEAN + ", " + _NAMED_TOTALS + ", " + _DENSE + "SELECT * FROM dense"
WATCH_CELL_COLORS_SQL = (
    _CLEAN + ", " + _NAMED_TOTALS + ", " + _DENSE + ", scaled_input AS (SELECT *, "
    "(SELECT COALESCE(max(watch_events), 0) FROM dense) AS m FROM dense) " + _SCALE_SQL
)
WATCH_HEATMAP_SQL = (
    _CLEAN + ", " + _NAMED_TOTALS + ", "
    "shown AS (SELECT project_name FROM top ORDER BY total_watch_events DESC, project_name ASC LIMIT 10), "
    "scaled_input AS (SELECT s.project_name, h.hour, COALESCE(c.watch_events, 0) AS watch_events, "
    "(SELECT COALESCE(max(c2.watch_events), 0) FROM cells c2 JOIN top USING (project_name) "
    "WHERE c2.hour IS NOT NULL) AS m "
    "FROM shown s CROSS JOIN hours h LEFT JOIN cells c ON c.project_name = s.project_name AND c.hour = h.hour) "
    + _SCALE_SQL
)
