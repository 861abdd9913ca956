"""Column expressions shared by the operators.

Every function here returns a native Spark ``Column``; none of them evaluates
Python per row, so they stay inside whole-stage code generation.
"""

from repopulse.functions.bots import DEFAULT_BOT_PATTERN, has_bot_commit, is_bot_email
from repopulse.functions.colors import heat_color, intensity
from repopulse.functions.events import event_leaves, flatten_event
from repopulse.functions.names import owner_name, project_name
from repopulse.functions.times import (
    event_date,
    event_hour_start,
    event_time,
    hour_of_day,
    shard_date,
    shard_hour_start,
)

__all__ = [
    "DEFAULT_BOT_PATTERN",
    "event_date",
    "event_hour_start",
    "event_leaves",
    "event_time",
    "flatten_event",
    "has_bot_commit",
    "heat_color",
    "hour_of_day",
    "intensity",
    "is_bot_email",
    "owner_name",
    "project_name",
    "shard_date",
    "shard_hour_start",
]
