"""Repository name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def project_name(repo_name: Column) -> Column:
    """Second '/'-separated part of ``owner/project``; the owner is discarded.

    'a/b/c' gives 'b', 'a/' gives '' and a name without '/' (or NULL) gives
    NULL. ``get`` returns NULL for a missing index instead of failing under ANSI
    mode, and ``split`` keeps trailing empty parts.
    """
    return F.get(F.split(repo_name, "/", -1), 1)


def owner_name(repo_name: Column) -> Column:
    """Text before the first '/', or NULL when the name has no '/'."""
    return F.when(F.instr(repo_name, "/") > 0, F.substring_index(repo_name, "/", 1))
