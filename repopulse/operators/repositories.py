"""How repositories are doing: whom they depend on, and what their watchers do next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import event_leaves, event_time
from repopulse.functions.rows import keep_where
from repopulse.operators.cleaning import EVENTS_SQL, PUSH_EVENT, SURVIVES_SQL, WATCH_EVENT, drop_bot_pushes
from repopulse.operators.medians import exact_medians

_HOUR = 3_600_000_000  # microseconds


def repository_commits(events: DataFrame) -> DataFrame:
    """(repo_name, sha, email): each commit of a surviving push once, however often it was pushed or archived."""
    leaves = event_leaves(events)
    pushes = drop_bot_pushes(events).where((leaves["type"] == PUSH_EVENT) & leaves["repo_name"].isNotNull())
    commits = pushes.select(
        leaves["repo_name"].alias("repo_name"),
        F.inline(F.arrays_zip(leaves["commits"]["sha"], leaves["commit_emails"])).alias("sha", "email"),
    )
    return commits.where(F.col("sha").isNotNull()).distinct()


def repository_bus_factor(events: DataFrame) -> DataFrame:
    """(repo_name, commits, authors, bus_factor): the fewest authors who together made at least half of the commits.

    Authors with equally many commits are counted together before they are put in order, so a
    repository's window holds one row per different number of commits, not one per author.
    """
    by_author = repository_commits(events).groupBy("repo_name", "email").agg(F.count(F.lit(1)).alias("made"))
    equals = by_author.groupBy("repo_name", "made").agg(F.count(F.lit(1)).alias("people"))

    repository = Window.partitionBy("repo_name")
    busiest_first = repository.orderBy(F.desc("made"))
    made = F.col("made") * F.col("people")
    placed = equals.select(
        "repo_name",
        "made",
        F.sum(made).over(repository).alias("commits"),
        F.sum("people").over(repository).alias("authors"),
        (F.sum(made).over(busiest_first) - made).alias("made_before"),
        (F.sum("people").over(busiest_first) - F.col("people")).alias("people_before"),
        made.alias("made_here"),
    )
    missing = F.col("commits") - 2 * F.col("made_before")
    return placed.where((missing > 0) & (missing <= 2 * F.col("made_here"))).select(
        "repo_name",
        "commits",
        "authors",
        (F.col("people_before") + F.ceil(missing / (2 * F.col("made")))).alias("bus_factor"),
    )


def watcher_followups(events: DataFrame) -> DataFrame:
    """What watchers of a repository go on to do there: (repo_name, type, accounts, median_hours).

    An account counts for a type of event if its first such event in the repository is later than
    its first watch. ``median_hours`` is the exact median of the time between the two.
    """
    leaves = event_leaves(events)
    known = leaves["type"].isNotNull() & leaves["actor_id"].isNotNull() & leaves["repo_name"].isNotNull()
    rows = drop_bot_pushes(events).where(known).select(
        leaves["actor_id"].alias("actor_id"),
        leaves["repo_name"].alias("repo_name"),
        leaves["type"].alias("type"),
        F.unix_micros(event_time(leaves["created_at"])).alias("at"),
    )
    # A plain filter on the time would parse it twice.
    firsts = keep_where(rows, F.col("at").isNotNull()).groupBy("actor_id", "repo_name", "type").agg(F.min("at").alias("at"))
    # An account has one row per type of event in a repository, which bounds the window.
    watched = F.min(F.when(F.col("type") == WATCH_EVENT, F.col("at"))).over(Window.partitionBy("actor_id", "repo_name"))
    waits = firsts.select("repo_name", "type", (F.col("at") - watched).alias("wait")).where(F.col("wait") > 0)
    return exact_medians(waits, ["repo_name", "type"], "wait", _HOUR).select(
        "repo_name", "type", F.col("rows_counted").alias("accounts"), (F.col("median") / _HOUR).alias("median_hours")
    )


# Equivalent SQL (DuckDB, over a view ``repo_events``).

REPOSITORY_BUS_FACTOR_SQL = (
    f"WITH pushed AS (SELECT repo.name AS repo_name, unnest(payload.commits) AS c FROM ({EVENTS_SQL}) e "
    f"WHERE type = 'PushEvent' AND repo.name IS NOT NULL AND {SURVIVES_SQL}), "
    "commits AS (SELECT DISTINCT repo_name, c.sha AS sha, c.author.email AS email FROM pushed WHERE c.sha IS NOT NULL), "
    "authors AS (SELECT repo_name, email, count(*) AS made FROM commits GROUP BY ALL), "
    "placed AS (SELECT repo_name, sum(made) OVER w AS upto, row_number() OVER w AS place, "
    "sum(made) OVER (PARTITION BY repo_name) AS total FROM authors "
    "WINDOW w AS (PARTITION BY repo_name ORDER BY made DESC, email ROWS UNBOUNDED PRECEDING)) "
    "SELECT repo_name, CAST(max(total) AS BIGINT) AS commits, count(*) AS authors, "
    "min(place) FILTER (WHERE 2 * upto >= total) AS bus_factor FROM placed GROUP BY repo_name"
)
WATCHER_FOLLOWUPS_SQL = (
    f"WITH firsts AS (SELECT actor.id AS actor_id, repo.name AS repo_name, type, min(epoch_us(ts)) AS event_at "
    f"FROM ({EVENTS_SQL}) e WHERE {SURVIVES_SQL} AND type IS NOT NULL AND actor.id IS NOT NULL "
    "AND repo.name IS NOT NULL AND ts IS NOT NULL GROUP BY ALL) "
    "SELECT f.repo_name, f.type, count(*) AS accounts, median(f.event_at - w.event_at) / 3600000000 AS median_hours "
    "FROM firsts f JOIN firsts w ON f.actor_id = w.actor_id AND f.repo_name = w.repo_name AND w.type = 'WatchEvent' "
    "WHERE f.event_at > w.event_at GROUP BY ALL"
)
