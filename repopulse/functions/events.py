"""Access to event fields in either layout.

Events arrive nested (``repo.name``, ``payload.commits``), as the archive
delivers them, and are landed flat (``repo_name``, ``payload_commits``). The
operators read a handful of leaves through :func:`event_leaves`, so they run
on both layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.schema import FLAT_EVENT_COLUMNS


def is_flat(df: DataFrame) -> bool:
    return "repo_name" in df.columns


def event_leaves(df: DataFrame) -> dict[str, Column]:
    """Columns for the event leaves the analytics read."""
    if is_flat(df):
        return {
            "type": F.col("type"),
            "repo_name": F.col("repo_name"),
            "created_at": F.col("created_at"),
            "actor_id": F.col("actor_id"),
            "actor_login": F.col("actor_login"),
            "commits": F.col("payload_commits"),
            "commit_emails": F.col("payload_commits.author_email"),
        }
    return {
        "type": F.col("type"),
        "repo_name": F.col("repo.name"),
        "created_at": F.col("created_at"),
        "actor_id": F.col("actor.id"),
        "actor_login": F.col("actor.login"),
        "commits": F.col("payload.commits"),
        "commit_emails": F.col("payload.commits.author.email"),
    }


def _keep(path: str, value: Column) -> Column:
    return value


def _flat_commit(commit: Column, guard=_keep) -> Column:
    flat = F.struct(
        guard("$.sha", commit["sha"]).alias("sha"),
        guard("$.author.email", commit["author"]["email"]).alias("author_email"),
        guard("$.author.name", commit["author"]["name"]).alias("author_name"),
        guard("$.message", commit["message"]).alias("message"),
        commit["distinct"].alias("is_distinct"),
        guard("$.url", commit["url"]).alias("url"),
    )
    return F.when(commit.isNotNull(), flat)


# String fields of the actor, repo and payload structs.
_ACTOR_STRINGS = {"login", "display_login", "gravatar_id", "url", "avatar_url"}
_REPO_STRINGS = {"name", "url"}
# Read wide, so that a number out of range is NULL rather than of the wrong type.
_PAYLOAD_INTEGERS = {"size", "distinct_size"}
_PAYLOAD_STRINGS = {"ref", "head", "before"}


def flat_event_columns(
    prefix: str = "", string_guard=None, commit_string_guard=None, commits: Column | None = None
) -> list[Column]:
    """Flat columns of a nested event struct (or of top-level nested columns when
    ``prefix`` is empty), in the order of ``FLAT_EVENT_COLUMNS``.

    ``string_guard(json_path, column)`` and ``commit_string_guard(index,
    json_path, column)`` may wrap the string fields, e.g. to null values that
    were not JSON strings; ``commits`` may replace the nested commit list.
    """
    guard = string_guard or _keep

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    columns = [
        guard("$.id", c("id")).alias("id"),
        guard("$.type", c("type")).alias("type"),
    ]
    for field in ["id", "login", "display_login", "gravatar_id", "url", "avatar_url"]:
        value = c(f"actor.{field}")
        columns.append((guard(f"$.actor.{field}", value) if field in _ACTOR_STRINGS else value).alias(f"actor_{field}"))
    for field in ["id", "name", "url"]:
        value = c(f"repo.{field}")
        columns.append((guard(f"$.repo.{field}", value) if field in _REPO_STRINGS else value).alias(f"repo_{field}"))
    for field in ["repository_id", "push_id", "size", "distinct_size", "ref", "head", "before"]:
        value = c(f"payload.{field}")
        if field in _PAYLOAD_INTEGERS:
            value = value.try_cast("int")
        columns.append(
            (guard(f"$.payload.{field}", value) if field in _PAYLOAD_STRINGS else value).alias(f"payload_{field}")
        )
    nested_commits = c("payload.commits") if commits is None else commits
    if commit_string_guard:
        flat_commits = F.transform(
            nested_commits,
            lambda commit, i: _flat_commit(commit, lambda path, value: commit_string_guard(i, path, value)),
        )
    else:
        flat_commits = F.transform(nested_commits, lambda commit: _flat_commit(commit))
    columns.append(flat_commits.alias("payload_commits"))
    columns.append(c("public").alias("is_public"))
    columns.append(guard("$.created_at", c("created_at")).alias("created_at"))
    return columns


def flatten_event(df: DataFrame, *extra: str) -> DataFrame:
    """Nested events to the flat layout; ``extra`` columns are kept after them."""
    if is_flat(df):
        return df.select(*FLAT_EVENT_COLUMNS, *extra)
    return df.select(*flat_event_columns(), *extra)
