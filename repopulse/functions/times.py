"""Event and shard times.

Hours and dates are computed from epoch arithmetic, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants accepted as event times: date, 'T', time, optional
# fraction and an explicit zone ('Z' or a +HH:MM / -HH:MM offset).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Hourly shard file names: 'YYYY-MM-DD-H.json.gz' with an unpadded hour.
SHARD_FILE_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz\z"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def event_time(created_at: Column) -> Column:
    """Parse an ISO-8601 instant; NULL for NULL, any other form or out-of-range fields."""
    return F.when(created_at.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(created_at))


def _epoch_hours(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / _SECONDS_PER_HOUR)


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a timestamp in UTC."""
    return F.pmod(_epoch_hours(ts), F.lit(24)).cast("int")


def event_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def event_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(_epoch_hours(ts) * _SECONDS_PER_HOUR)


def shard_date(shard_file: Column) -> Column:
    """Date named by a shard file, NULL when the name is not a shard name."""
    return F.try_to_date(F.regexp_extract(shard_file, SHARD_FILE_PATTERN, 1), "yyyy-MM-dd")


def shard_hour_start(shard_file: Column) -> Column:
    """Start of the UTC hour named by a shard file."""
    hour = F.regexp_extract(shard_file, SHARD_FILE_PATTERN, 2).try_cast("int")
    day_seconds = F.unix_date(shard_date(shard_file)).cast("bigint") * _SECONDS_PER_DAY
    return F.timestamp_seconds(day_seconds + hour * _SECONDS_PER_HOUR)
