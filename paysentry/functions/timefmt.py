"""Event-time parsing, formatting and bucketing, all in UTC.

Payload times are text. The accepted form is ``yyyy-MM-dd``, a space or ``T``,
``HH:mm:ss``, an optional fraction of up to six digits and an optional zone
(``Z`` or ``+HH:MM`` / ``-HH:MM``). Text without a zone means UTC. Anything else
parses to null and never raises, so one bad message cannot stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted payload time text, and the zone suffix within it.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Window-end text written by the velocity detector.
PLAIN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(text: Column) -> Column:
    """Parse payload time text into a UTC timestamp; other text gives null."""
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def parse_plain_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as UTC; other text gives null."""
    return F.when(text.rlike(PLAIN_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def format_timestamp(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC for the engine)."""
    return F.date_format(ts, TEXT_FORMAT)


def normalize_timestamp_text(text: Column) -> Column:
    """Replace every upper-case ``T`` by a space, then cut the text before its first ``.``."""
    return F.substring_index(F.translate(text, "T", " "), ".", 1)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to its epoch-aligned bucket of the given width."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def bucket_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned bucket holding a timestamp."""
    return time_bucket(ts, seconds) + F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
