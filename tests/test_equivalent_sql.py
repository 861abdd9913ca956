"""Each batch result equals its equivalent SQL, on regular and on odd tables."""

from __future__ import annotations

import pytest

from repopulse.jobs import batch
from repopulse.operators import cleaning, counts, ranking
from repopulse.plans import dashboard
from tests.compare import assert_same_rows

CASES = {
    "clean_events": (batch.clean_events, cleaning.CLEAN_EVENTS_SQL),
    "summarize_events": (batch.summarize_events, cleaning.SUMMARIZE_EVENTS_SQL),
    "filter_event_type": (batch.filter_event_type, cleaning.FILTER_EVENT_TYPE_SQL),
    "project_name_of_repo": (batch.project_name_of_repo, cleaning.PROJECT_NAME_OF_REPO_SQL),
    "event_hour": (batch.event_hour, cleaning.EVENT_HOUR_SQL),
    "bot_commit_flags": (batch.bot_commit_flags, cleaning.BOT_COMMIT_FLAGS_SQL),
    "bot_filter_audit": (batch.bot_filter_audit, cleaning.BOT_FILTER_AUDIT_SQL),
    "watch_count_by_project": (batch.watch_count_by_project, counts.WATCH_COUNT_BY_PROJECT_SQL),
    "watch_count_by_project_hour": (batch.watch_count_by_project_hour, counts.WATCH_COUNT_BY_PROJECT_HOUR_SQL),
    "count_by_project_hour": (batch.count_by_project_hour, counts.COUNT_BY_PROJECT_HOUR_SQL),
    "events_per_type_hour": (batch.events_per_type_hour, counts.EVENTS_PER_TYPE_HOUR_SQL),
    "project_type_mix": (batch.project_type_mix, counts.PROJECT_TYPE_MIX_SQL),
    "events_per_day_hour": (batch.events_per_day_hour, counts.EVENTS_PER_DAY_HOUR_SQL),
    "watchers_per_project": (batch.watchers_per_project, counts.WATCHERS_PER_PROJECT_SQL),
    "shared_project_names": (batch.shared_project_names, counts.SHARED_PROJECT_NAMES_SQL),
    "bot_email_matches": (batch.bot_email_matches, counts.BOT_EMAIL_MATCHES_SQL),
    "commit_counts_by_author": (batch.commit_counts_by_author, counts.COMMIT_COUNTS_BY_AUTHOR_SQL),
    "bot_push_share_by_hour": (batch.bot_push_share_by_hour, counts.BOT_PUSH_SHARE_BY_HOUR_SQL),
    "late_event_lag": (batch.late_event_lag, counts.LATE_EVENT_LAG_SQL),
    "bot_actor_share_by_hour": (batch.bot_actor_share_by_hour, counts.BOT_ACTOR_SHARE_BY_HOUR_SQL),
    "top_active_actors": (batch.top_active_actors, ranking.TOP_ACTIVE_ACTORS_SQL),
    "rank_projects_in_hour": (batch.rank_projects_in_hour, ranking.RANK_PROJECTS_IN_HOUR_SQL),
    "top_k_in_hour": (batch.top_k_in_hour, ranking.TOP_K_IN_HOUR_SQL),
    "leader_hours_per_project": (batch.leader_hours_per_project, ranking.LEADER_HOURS_PER_PROJECT_SQL),
    "watch_leaders_by_day": (batch.watch_leaders_by_day, ranking.WATCH_LEADERS_BY_DAY_SQL),
    "events_per_hour": (batch.events_per_hour, dashboard.EVENTS_PER_HOUR_SQL),
    "events_per_hour_for_day": (batch.events_per_hour_for_day, dashboard.EVENTS_PER_HOUR_FOR_DAY_SQL),
    "top_watched": (batch.top_watched, dashboard.TOP_WATCHED_SQL),
    "top_watched_view": (batch.top_watched_view, dashboard.TOP_WATCHED_VIEW_SQL),
    "top_watched_for_day": (batch.top_watched_for_day, dashboard.TOP_WATCHED_FOR_DAY_SQL),
    "max_watch_cell": (batch.max_watch_cell, dashboard.MAX_WATCH_CELL_SQL),
    "watch_hour_pivot": (batch.watch_hour_pivot, dashboard.WATCH_HOUR_PIVOT_SQL),
    "watch_cells_with_totals": (batch.watch_cells_with_totals, dashboard.WATCH_CELLS_WITH_TOTALS_SQL),
    "top_watched_cells": (batch.top_watched_cells, dashboard.TOP_WATCHED_CELLS_SQL),
    "dense_watch_grid": (batch.dense_watch_grid, dashboard.DENSE_WATCH_GRID_SQL),
    "watch_cell_colors": (batch.watch_cell_colors, dashboard.WATCH_CELL_COLORS_SQL),
    "watch_heatmap": (batch.watch_heatmap, dashboard.WATCH_HEATMAP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
