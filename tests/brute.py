"""Plain-Python statements of the shard-line rules, used to check the Spark jobs."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq

STRING, INTEGER, BOOLEAN, OBJECT, ARRAY = "string", "integer", "boolean", "object", "array"

EVENT_TYPES = {
    "id": STRING,
    "type": STRING,
    "actor": (OBJECT, {"id": INTEGER, "login": STRING, "display_login": STRING, "gravatar_id": STRING,
                       "url": STRING, "avatar_url": STRING}),
    "repo": (OBJECT, {"id": INTEGER, "name": STRING, "url": STRING}),
    "payload": (OBJECT, {
        "repository_id": INTEGER, "push_id": INTEGER, "size": INTEGER, "distinct_size": INTEGER,
        "ref": STRING, "head": STRING, "before": STRING,
        "commits": (ARRAY, (OBJECT, {"sha": STRING, "author": (OBJECT, {"email": STRING, "name": STRING}),
                                     "message": STRING, "distinct": BOOLEAN, "url": STRING})),
    }),
    "public": BOOLEAN,
    "created_at": STRING,
}


def table(tables_dir: str, name: str):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pandas()


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_object(line: str):
    try:
        value = json.loads(line, parse_constant=_no_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_blank(line: str) -> bool:
    return line.strip(" \t\n\r\x0b\x0c") == ""


def _kind_ok(value, kind) -> bool:
    if kind == STRING:
        return isinstance(value, str)
    if kind == INTEGER:
        return isinstance(value, int) and not isinstance(value, bool)
    if kind == BOOLEAN:
        return isinstance(value, bool)
    return False


def mistyped(value, spec) -> bool:
    """Whether a declared field at any depth holds a non-null value of the wrong JSON type."""
    if value is None:
        return False
    if isinstance(spec, tuple):
        kind, inner = spec
        if kind == OBJECT:
            if not isinstance(value, dict):
                return True
            return any(mistyped(value.get(k), s) for k, s in inner.items())
        if not isinstance(value, list):
            return True
        return any(mistyped(v, inner) for v in value)
    return not _kind_ok(value, spec)


def current_delivery_ids(deliveries) -> set:
    replaced = set(deliveries.replaces_delivery_id.dropna().astype("int64"))
    return set(deliveries.delivery_id) - replaced


def quarantine(tables_dir: str) -> Counter:
    lines, deliveries = table(tables_dir, "event_lines"), table(tables_dir, "shard_deliveries")
    current = current_delivery_ids(deliveries)
    out = Counter()
    for delivery_id, line_no, line in zip(lines.delivery_id, lines.line_no, lines.line):
        if delivery_id not in current or is_blank(line):
            continue
        obj = parse_object(line)
        if obj is None:
            out[(delivery_id, line_no, "not_object")] += 1
        elif mistyped(obj, (OBJECT, EVENT_TYPES)):
            out[(delivery_id, line_no, "mistyped")] += 1
    return out


def landed_ids(tables_dir: str) -> Counter:
    """(delivery_id, id, shard_file) of every object line of the current deliveries."""
    lines, deliveries = table(tables_dir, "event_lines"), table(tables_dir, "shard_deliveries")
    current = current_delivery_ids(deliveries)
    shard = dict(zip(deliveries.delivery_id, deliveries.shard_file))
    out = Counter()
    for delivery_id, line in zip(lines.delivery_id, lines.line):
        if delivery_id in current and not is_blank(line):
            obj = parse_object(line)
            if obj is not None:
                event_id = obj.get("id") if isinstance(obj.get("id"), str) else None
                out[(delivery_id, event_id, shard[delivery_id])] += 1
    return out
