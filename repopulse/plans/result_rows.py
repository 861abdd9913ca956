"""All dashboard results as one long table, one row per count.

Results of different shapes can then be compared row by row, for instance those of
two tables that should hold the same events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.plans import dashboard


def _rows(df: DataFrame, result: str, measure: str, hour: Column, project: Column, events: Column, *heat: Column) -> DataFrame:
    intensity, color = heat or (F.lit(None).cast("double"), F.lit(None).cast("string"))
    return df.select(
        F.lit(result).alias("result"),
        F.lit(measure).alias("measure"),
        hour.alias("hour"),
        project.alias("project_name"),
        events.alias("events"),
        intensity.alias("intensity"),
        color.alias("color"),
    )


def result_rows(clean: DataFrame) -> DataFrame:
    """(result, measure, hour, project_name, events, intensity, color) of the six dashboard results.

    ``measure`` names the column or field that holds the count. What a count does not belong to is
    NULL. ``clean`` is read once for each result, so it should be stored.
    """
    hour, project = F.col("hour"), F.col("project_name")
    no_hour, no_project = F.lit(None).cast("int"), F.lit(None).cast("string")
    watched = dashboard.top_watched_hourly(clean)
    overview = dashboard.hourly_overview(clean)
    # ``inline`` leaves out an hour without a leaderboard.
    boards = {
        "top_projects_by_hour": dashboard.top_projects_by_hour(clean),
        "hourly_overview": overview,
    }
    parts = [
        _rows(dashboard.events_per_hour(clean), "events_per_hour", "total_events", hour, no_project, F.col("total_events")),
        _rows(dashboard.top_watched(clean), "top_watched", "watch_events", no_hour, project, F.col("watch_events")),
        _rows(watched, "top_watched_hourly", "total_watch_events", no_hour, project, F.col("total_watch_events")),
        _rows(
            watched.select("project_name", F.explode("hourly_watch_events").alias("hour", "n")),
            "top_watched_hourly", "hourly_watch_events", hour, project, F.col("n"),
        ),
        _rows(overview, "hourly_overview", "total_events", hour, no_project, F.col("total_events")),
        *[
            _rows(board.select("hour", F.inline("projects")), name, "event_count", hour, project, F.col("event_count"))
            for name, board in boards.items()
        ],
        _rows(
            dashboard.watch_heatmap(clean), "watch_heatmap", "watch_events", hour, project, F.col("watch_events"),
            F.col("intensity"), F.col("color"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
