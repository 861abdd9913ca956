"""Automated-author detection on commit lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL LIKE pattern of automated commit authors: the case-sensitive substring 'bot@'.
DEFAULT_BOT_PATTERN = "%bot@%"


def is_bot_email(email: Column, pattern: str = DEFAULT_BOT_PATTERN) -> Column:
    """Case-sensitive LIKE match of a commit author email."""
    return email.like(pattern)


def _substring_of(pattern: str) -> str | None:
    """The literal of a '%literal%' LIKE pattern without other wildcards, else None."""
    inner = pattern[1:-1]
    if len(pattern) < 3 or pattern[0] != "%" or pattern[-1] != "%":
        return None
    if any(ch in inner for ch in "%_\\\x00"):
        return None
    return inner


def has_bot_commit(commit_emails: Column, pattern: str = DEFAULT_BOT_PATTERN) -> Column:
    """Whether any commit author email matches, with three-valued logic.

    True if some email matches; false for an empty list or when every email is
    non-NULL and none matches; NULL when the list is NULL, or when nothing
    matches and some email (or its author) is NULL. ``commit_emails`` should be
    the extracted email array (``payload.commits.author.email``) rather than
    the commit structs, so that Parquet reads only that one leaf.

    For a substring pattern ('%text%') the emails are joined with a NUL
    separator and searched once, which stays inside generated code; a match
    cannot span two emails because the text holds no NUL. Other patterns are
    tested per element with ``exists``.
    """
    needle = _substring_of(pattern)
    if needle is None:
        return F.exists(commit_emails, lambda email: is_bot_email(email, pattern))
    joined = F.array_join(commit_emails, "\x00")
    has_null = F.size(commit_emails) != F.size(F.array_compact(commit_emails))
    return (
        F.when(joined.contains(needle), F.lit(True))
        .when(has_null, F.lit(None).cast("boolean"))
        .when(commit_emails.isNotNull(), F.lit(False))
    )
