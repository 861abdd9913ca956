"""Hourly shard files of the archive: reading, validation and landing.

Shard files are gzip JSON-lines files named 'YYYY-MM-DD-H.json.gz'. They are
read as text lines (``\\n`` separated, so a stray carriage return stays inside
its line) and each line is parsed with ``from_json`` against the fixed event
schema: no inference, undeclared keys ignored, missing keys NULL, and a value
of the wrong JSON type NULL while its siblings keep theirs. Gzip files are not
splittable, so a file is read by one task; landing them as Parquet once makes
every later read splittable and columnar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.events import flat_event_columns
from repopulse.functions.rows import keep_where
from repopulse.functions.times import SHARD_FILE_PATTERN, shard_date
from repopulse.schema import EVENT_DDL, FLAT_EVENT_COLUMNS, STRICT_COMMIT_DDL, STRICT_EVENT_DDL

SHARD_SUFFIX = ".json.gz"
_CORRUPT = "_corrupt_record"
_BLANK = r"^\s*$"
_OPENS_OBJECT = r"^\s*\{"


def read_shard_lines(spark: SparkSession, path: str | list[str], name_glob: str | None = None) -> DataFrame:
    """Text lines of shard files with the file they came from.

    Columns: line, shard_file (the file name), file_path. ``path`` may be a
    folder, a glob or a list of them; ``name_glob`` keeps only files whose name
    matches it. A path that matches no file raises an error.
    """
    reader = spark.read.option("lineSep", "\n")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    lines = reader.text(path)
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("shard_file"),
        F.col("_metadata.file_path").alias("file_path"),
    )


def is_blank(line: Column) -> Column:
    """Empty or white-space-only lines, which carry no record."""
    return line.rlike(_BLANK)


def _string_of(value: Column) -> Column:
    """The text of a VARIANT-typed string field, NULL when the JSON value was not a string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _not_string(value: Column) -> Column:
    """Whether a VARIANT-typed string field holds a non-null JSON value of another type."""
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def _is_strict(parsed: DataFrame) -> bool:
    event_type = parsed.schema["event"].dataType
    return event_type["id"].dataType.typeName() == "variant"


# String fields of the event and of a commit, as paths into the parsed struct.
_STRING_FIELDS = [
    "id",
    "type",
    "actor.login",
    "actor.display_login",
    "actor.gravatar_id",
    "actor.url",
    "actor.avatar_url",
    "repo.name",
    "repo.url",
    "payload.ref",
    "payload.head",
    "payload.before",
    "created_at",
]
_COMMIT_STRING_FIELDS = ["sha", "author.email", "author.name", "message", "url"]


def _nested(struct: Column, path: str) -> Column:
    for name in path.split("."):
        struct = struct.getField(name)
    return struct


def is_one_object(line: Column) -> Column:
    """Whether ``line`` is exactly one JSON object, with nothing before or after it.

    The parser stops at the end of the first value. So the line is put inside an
    object, where a strict parse has to find one key, and inside an array, where it
    has to be one element: text after the object breaks at least one of the two.
    """
    inside = F.concat(F.lit('{"v":'), line, F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _CORRUPT}
    parsed = F.from_json(inside, f"v MAP<STRING, STRING>, {_CORRUPT} STRING", strict)
    return F.coalesce(
        line.rlike(_OPENS_OBJECT)
        & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(inside)) == 1)
        & parsed[_CORRUPT].isNull(),
        F.lit(False),
    )


def parse_lines(lines: DataFrame, strict_strings: bool = True) -> DataFrame:
    """Parse non-blank ``line`` values with the event schema.

    Adds ``is_object`` (whether the line is one JSON object) and ``event`` (the
    parsed struct; all fields NULL for a line that is not a JSON object).

    ``from_json`` nulls a mistyped integer, boolean, object or array field but
    would keep the text of any JSON value found in a string field. With
    ``strict_strings`` the string fields are parsed as VARIANT, so that
    :func:`flat_events` keeps only real strings and :func:`quarantine_bad_lines`
    can tell the JSON type, from the same single parse.
    """
    schema = f"{STRICT_EVENT_DDL if strict_strings else EVENT_DDL}, {_CORRUPT} STRING"
    line = F.col("line")
    # The object test reads the line only: a filter on it (landing keeps object
    # lines) then runs before the parse instead of pulling a copy of it along.
    parsed = lines.where(~is_blank(line)).withColumn("is_object", is_one_object(line))
    event = F.from_json("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return parsed.withColumn("event", F.when(F.col("is_object"), event))


def _commit_list(parsed_commits: Column, line: Column) -> Column:
    """The parsed commit list; when ``from_json`` dropped it because one entry is not an
    object, the list is rebuilt entry by entry from the line, the odd entries NULL.
    Only lines that mention "commits" and lost the list are parsed again."""
    entries = F.try_variant_get(F.try_parse_json(line), "$.payload.commits", "array<variant>")
    rebuilt = F.transform(
        entries,
        lambda entry: F.when(
            F.schema_of_variant(entry).startswith("OBJECT"), F.from_json(F.to_json(entry), STRICT_COMMIT_DDL)
        ),
    )
    lost = parsed_commits.isNull() & line.contains('"commits"')
    return F.when(lost, rebuilt).otherwise(parsed_commits)


def flat_events(parsed: DataFrame, *extra: str) -> DataFrame:
    """Parsed lines in the flat event layout; ``extra`` columns are kept after them.

    When the lines were parsed with ``strict_strings``, a declared string field
    whose JSON value was not a string is NULL.
    """
    if not _is_strict(parsed):
        return parsed.select(*flat_event_columns("event."), *extra)
    commits = _commit_list(F.col("event.payload.commits"), F.col("line"))
    return parsed.select(
        *flat_event_columns(
            "event.",
            string_guard=lambda path, value: _string_of(value),
            commit_string_guard=lambda index, path, value: _string_of(value),
            commits=commits,
        ),
        *extra,
    )


def read_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON-lines event files with the fixed schema, tolerating bad records.

    One row per non-blank line, in the flat layout. A line that is not one
    JSON object (truncated, not JSON, an array, ``null``) gives one row with
    every column NULL. Nothing is de-duplicated.
    """
    return flat_events(parse_lines(read_shard_lines(spark, path)))


def read_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """``read_events`` over the shard files of one day, chosen by file name only.

    ``root`` is the folder holding the shards (it may be a glob of folders).
    Late events of other days inside those files are kept; events of ``day``
    in other days' files are not. A day without files is an error.
    """
    return read_events(spark, f"{root.rstrip('/')}/{day}-*{SHARD_SUFFIX}")


def landed_events(parsed: DataFrame, *extra: str) -> DataFrame:
    """Object lines in the flat layout with shard_file and shard_date."""
    return flat_events(parsed.where("is_object"), "shard_file", *extra).withColumn(
        "shard_date", shard_date(F.col("shard_file"))
    )


def ingest_hourly_shards(spark: SparkSession, path: str | list[str], table_path: str) -> DataFrame:
    """Land shard files as a Parquet table partitioned by ``shard_date`` and ``shard_file``.

    One row per line that is one JSON object; blank lines give nothing and
    other lines are left to ``quarantine_bad_lines``. Within a date each shard file
    has its own partition, and only those of the files read are overwritten: landing
    a later hour keeps the earlier ones, and running again over the same files, or
    after a stop, leaves exactly the same rows. Where several deliveries bear the same
    file name, land them together: a later run replaces all rows of the names it reads.
    Returns the landed table.
    """
    return land(landed_events(parse_lines(read_shard_lines(spark, path))), table_path)


def land(rows: DataFrame, table_path: str) -> DataFrame:
    """Write ``landed_events`` rows to the landed table, in place of those of the same shard files."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard_date", "shard_file")
        .parquet(table_path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path).select(*rows.columns)


def ingest_days(spark: SparkSession, root: str, days: list[str], table_path: str) -> DataFrame:
    """Land the shard files of the given days (chosen by file name) into the table.

    Only the listed days' partitions are replaced; other days stay as they are.
    """
    paths = [f"{root.rstrip('/')}/{day}-*{SHARD_SUFFIX}" for day in days]
    return ingest_hourly_shards(spark, paths, table_path)


def mistyped_fields(event: Column) -> Column:
    """Whether a JSON object line, parsed with ``strict_strings``, holds a value of the
    wrong JSON type at any depth of the event schema. Missing and undeclared keys
    are not errors.

    The parser's corrupt-record field is set when a non-string field failed to
    convert; string fields carry their JSON type as VARIANT.
    """
    bad_string = F.lit(False)
    for path in _STRING_FIELDS:
        bad_string = bad_string | _not_string(_nested(event, path))

    def bad_commit(commit: Column) -> Column:
        result = F.lit(False)
        for path in _COMMIT_STRING_FIELDS:
            result = result | _not_string(_nested(commit, path))
        return result

    commits = F.coalesce(F.exists(_nested(event, "payload.commits"), bad_commit), F.lit(False))
    return event[_CORRUPT].isNotNull() | bad_string | commits


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid event records, with the reason.

    ``lines`` has delivery_id, line_no, shard_file and line. A non-blank line
    that is not exactly one JSON object is 'not_object'; an object with a
    declared field of the wrong JSON type is 'mistyped'. Blank lines are not
    reported.
    """
    parsed = parse_lines(lines, strict_strings=True)
    reason = F.when(~F.col("is_object"), F.lit("not_object")).when(mistyped_fields(F.col("event")), F.lit("mistyped"))
    reasons = parsed.select("delivery_id", "line_no", "shard_file", reason.alias("reason"), "line")
    # A plain filter on the reason would be pushed below the parse and copy
    # ``from_json`` into every reference to the event.
    return keep_where(reasons, F.col("reason").isNotNull())


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that no other delivery replaces."""
    replaced = deliveries.where(F.col("replaces_delivery_id").isNotNull()).select(
        F.col("replaces_delivery_id").alias("delivery_id")
    )
    return deliveries.join(replaced, "delivery_id", "left_anti")


def delivery_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of the given deliveries with their shard file name."""
    return lines.join(deliveries.select("delivery_id", "shard_file"), "delivery_id")


def shard_completeness(deliveries: DataFrame) -> DataFrame:
    """Per shard date: how many of the 24 hourly shards arrived, and the missing hours.

    Replaced deliveries still count as arrived.
    """
    named = deliveries.select(
        shard_date(F.col("shard_file")).alias("shard_date"),
        F.regexp_extract("shard_file", SHARD_FILE_PATTERN, 2).try_cast("int").alias("hour"),
    ).where(F.col("shard_date").isNotNull() & F.col("hour").between(0, 23))
    per_day = named.groupBy("shard_date").agg(F.collect_set("hour").alias("hours"))
    return per_day.select(
        "shard_date",
        F.size("hours").alias("shards_present"),
        F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: ~F.array_contains("hours", h)).alias("missing_hours"),
    )


def delivery_replacement_audit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each replacing delivery: line counts of the old and new content and how many
    lines the replacement dropped and added, as multiset differences of exact text.

    Each line is tagged with the replacement it belongs to (as old or new
    content), then counted per (replacement, text) and summed per replacement:
    two aggregations, no join between the old and new lines.
    """
    pairs = deliveries.where(F.col("replaces_delivery_id").isNotNull()).select(
        "delivery_id", "replaces_delivery_id", "shard_file"
    )
    sides = pairs.select(
        F.col("delivery_id").alias("pair"), F.col("replaces_delivery_id").alias("delivery_id"), F.lit(True).alias("old")
    ).unionByName(pairs.select(F.col("delivery_id").alias("pair"), F.col("delivery_id"), F.lit(False).alias("old")))
    tagged = lines.select("delivery_id", "line").join(sides, "delivery_id")
    per_text = tagged.groupBy("pair", "line").agg(
        F.count_if(F.col("old")).alias("old_n"), F.count_if(~F.col("old")).alias("new_n")
    )
    per_pair = per_text.groupBy("pair").agg(
        F.sum("old_n").alias("old_lines"),
        F.sum("new_n").alias("new_lines"),
        F.sum(F.greatest(F.col("old_n") - F.col("new_n"), F.lit(0))).alias("dropped_lines"),
        F.sum(F.greatest(F.col("new_n") - F.col("old_n"), F.lit(0))).alias("added_lines"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(per_pair.withColumnRenamed("pair", "delivery_id"), "delivery_id", "left").select(
        "delivery_id",
        "replaces_delivery_id",
        "shard_file",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["old_lines", "new_lines", "dropped_lines", "added_lines"]],
    )


__all__ = [
    "FLAT_EVENT_COLUMNS",
    "current_deliveries",
    "delivery_lines",
    "delivery_replacement_audit",
    "flat_events",
    "ingest_hourly_shards",
    "is_blank",
    "landed_events",
    "mistyped_fields",
    "parse_lines",
    "quarantine_bad_lines",
    "read_day",
    "read_events",
    "read_shard_lines",
    "shard_completeness",
]
