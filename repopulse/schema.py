"""Schemas of the activity archive.

The archive delivers one JSON object per line. Every field is nullable; the
reader applies this fixed schema instead of inferring one, so undeclared keys
are ignored and missing keys read as NULL.
"""

from __future__ import annotations

# The nested event schema of the archive, as a Spark DDL string.
EVENT_DDL = (
    "id STRING, "
    "type STRING, "
    "actor STRUCT<id: BIGINT, login: STRING, display_login: STRING, gravatar_id: STRING, "
    "url: STRING, avatar_url: STRING>, "
    "repo STRUCT<id: BIGINT, name: STRING, url: STRING>, "
    "payload STRUCT<repository_id: BIGINT, push_id: BIGINT, size: INT, distinct_size: INT, "
    "ref: STRING, head: STRING, before: STRING, "
    "commits: ARRAY<STRUCT<sha: STRING, author: STRUCT<email: STRING, name: STRING>, "
    "message: STRING, distinct: BOOLEAN, url: STRING>>>, "
    "public BOOLEAN, "
    "created_at STRING"
)


# The event schema with every string field read as VARIANT: one parse then
# gives each string field's value together with its JSON type, so a number or
# object found where a string belongs can be told apart from a string.
STRICT_EVENT_DDL = (
    "id VARIANT, "
    "type VARIANT, "
    "actor STRUCT<id: BIGINT, login: VARIANT, display_login: VARIANT, gravatar_id: VARIANT, "
    "url: VARIANT, avatar_url: VARIANT>, "
    "repo STRUCT<id: BIGINT, name: VARIANT, url: VARIANT>, "
    "payload STRUCT<repository_id: BIGINT, push_id: BIGINT, size: BIGINT, distinct_size: BIGINT, "
    "ref: VARIANT, head: VARIANT, before: VARIANT, "
    "commits: ARRAY<STRUCT<sha: VARIANT, author: STRUCT<email: VARIANT, name: VARIANT>, "
    "message: VARIANT, distinct: BOOLEAN, url: VARIANT>>>, "
    "public BOOLEAN, "
    "created_at VARIANT"
)
STRICT_COMMIT_DDL = (
    "STRUCT<sha: VARIANT, author: STRUCT<email: VARIANT, name: VARIANT>, message: VARIANT, distinct: BOOLEAN, "
    "url: VARIANT>"
)

# One element of ``payload.commits`` in the nested schema.
COMMIT_DDL = (
    "STRUCT<sha: STRING, author: STRUCT<email: STRING, name: STRING>, message: STRING, distinct: BOOLEAN, url: STRING>"
)

# Element type of the flat commit list: the nested author struct is lifted
# into two columns and the reserved word `distinct` becomes `is_distinct`.
FLAT_COMMIT_DDL = (
    "STRUCT<sha: STRING, author_email: STRING, author_name: STRING, message: STRING, "
    "is_distinct: BOOLEAN, url: STRING>"
)

# Column order of the flat event layout used by landed tables and row-level outputs.
FLAT_EVENT_COLUMNS = [
    "id",
    "type",
    "actor_id",
    "actor_login",
    "actor_display_login",
    "actor_gravatar_id",
    "actor_url",
    "actor_avatar_url",
    "repo_id",
    "repo_name",
    "repo_url",
    "payload_repository_id",
    "payload_push_id",
    "payload_size",
    "payload_distinct_size",
    "payload_ref",
    "payload_head",
    "payload_before",
    "payload_commits",
    "is_public",
    "created_at",
]
