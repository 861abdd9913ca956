"""Property tests of shard-line parsing against plain-Python JSON rules."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repopulse.sources import shards
from tests import brute

# Made-up values for the test: each field gets a value of its declared JSON type
# or, sometimes, of another type.
ANY_VALUE = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 5), st.text(max_size=3), st.just([1]), st.just({"k": 1})
)
STRINGY = st.one_of(st.text(alphabet="ab/é\"\\", max_size=6), ANY_VALUE)
BIGINT = st.one_of(st.integers(0, 10**12), ANY_VALUE)
INTEGER = st.one_of(st.integers(0, 2**31 - 1), ANY_VALUE)
COMMIT = st.fixed_dictionaries(
    {},
    optional={
        "sha": STRINGY,
        "author": st.one_of(st.fixed_dictionaries({}, optional={"email": STRINGY, "name": STRINGY}), ANY_VALUE),
        "distinct": st.one_of(st.booleans(), ANY_VALUE),
    },
)
EVENT = st.fixed_dictionaries(
    {},
    optional={
        "id": STRINGY,
        "type": STRINGY,
        "actor": st.one_of(st.fixed_dictionaries({}, optional={"id": BIGINT, "login": STRINGY}), ANY_VALUE),
        "repo": st.one_of(st.fixed_dictionaries({}, optional={"id": BIGINT, "name": STRINGY}), ANY_VALUE),
        "payload": st.one_of(
            st.fixed_dictionaries(
                {}, optional={"size": INTEGER, "ref": STRINGY, "commits": st.one_of(st.lists(st.one_of(COMMIT, st.none()), max_size=3), ANY_VALUE)}
            ),
            ANY_VALUE,
        ),
        "public": st.one_of(st.booleans(), ANY_VALUE),
        "created_at": STRINGY,
        "extra": ANY_VALUE,
    },
)
JUNK = st.sampled_from(["", "   ", "\t", "null", "[1,2,3]", "[{\"id\":\"1\"}]", "123", "\"text\"", "not json", "{\"id\":\"1\"", "{}",
        '{"id":"1"}{"id":"2"}', '{"id":"1"} trailing', '{"id":"1"}]', '{"id":"1"}}', '{"id":"1"},"w":2', "{'id':'1'}", '{"id":"a\tb"}',
        '{"x":NaN,"id":"3"}', '{"payload":{"size":5000000000}}'])
LINE = st.one_of(EVENT.map(lambda e: json.dumps(e, ensure_ascii=False)), JUNK)


def _typed(value, kind):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "integer":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    return value if isinstance(value, bool) else None


def _int32(value):
    return value if value is not None and value < 2**31 else None


def _expected_row(line: str):
    obj = brute.parse_object(line)
    if obj is None:
        return (None,) * 8
    actor = obj.get("actor") if isinstance(obj.get("actor"), dict) else {}
    repo = obj.get("repo") if isinstance(obj.get("repo"), dict) else {}
    payload = obj.get("payload") if isinstance(obj.get("payload"), dict) else {}
    commits = payload.get("commits") if isinstance(payload.get("commits"), list) else None
    emails = None
    if commits is not None:
        emails = tuple(
            None if not isinstance(c, dict) else _typed((c.get("author") if isinstance(c.get("author"), dict) else {}).get("email"), "string")
            for c in commits
        )
    return (
        _typed(obj.get("id"), "string"),
        _typed(obj.get("type"), "string"),
        _typed(actor.get("id"), "integer"),
        _typed(actor.get("login"), "string"),
        _typed(repo.get("name"), "string"),
        _int32(_typed(payload.get("size"), "integer")),
        _typed(obj.get("public"), "boolean"),
        emails,
    )


def _mistyped_object(line: str) -> bool:
    obj = brute.parse_object(line)
    return obj is not None and brute.mistyped(obj, (brute.OBJECT, brute.EVENT_TYPES))


@settings(max_examples=6, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_read_events_and_quarantine_follow_json_rules(spark, lines):
    frame = spark.createDataFrame([(1, i + 1, "2024-01-08-1.json.gz", line) for i, line in enumerate(lines)],
                                  "delivery_id BIGINT, line_no BIGINT, shard_file STRING, line STRING")
    parsed = shards.flat_events(shards.parse_lines(frame), "line_no")
    got = Counter(
        (r.id, r.type, r.actor_id, r.actor_login, r.repo_name, r.payload_size, r.is_public,
         None if r.payload_commits is None else tuple(None if c is None else c.author_email for c in r.payload_commits))
        for r in parsed.collect()
    )
    expected = Counter(_expected_row(line) for line in lines if not brute.is_blank(line))
    assert got == expected

    reasons = {r.line_no: r.reason for r in shards.quarantine_bad_lines(frame).collect()}
    for i, line in enumerate(lines, start=1):
        if brute.is_blank(line):
            assert i not in reasons
        elif brute.parse_object(line) is None:
            assert reasons.get(i) == "not_object"
        elif _mistyped_object(line):
            assert reasons.get(i) == "mistyped"
        else:
            assert i not in reasons
