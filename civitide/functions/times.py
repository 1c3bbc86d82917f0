"""Helpers for timestamps, local dates and timetable times.

All conversions use epoch values and an explicit time zone. Casting between timestamps, dates and
strings would implicitly depend on the session time zone.
"""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitide.functions import ColumnOrName, column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_8601 = (
    r"\A(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d)(?::(\d\d)(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (to_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def to_local_date(dt: datetime, zone: str) -> date:
    """Return the calendar date of ``dt`` in ``zone``."""
    return to_utc(dt).astimezone(ZoneInfo(zone)).date()


def seconds_since_local_midnight(dt: datetime, zone: str) -> int:
    """Return the wall-clock time of ``dt`` in ``zone`` as seconds after midnight."""
    local_dt = to_utc(dt).astimezone(ZoneInfo(zone))
    return local_dt.hour * HOUR + local_dt.minute * MINUTE + local_dt.second


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def to_local_timestamp(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).try_cast("int"))


def local_date(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return epoch_seconds_to_date(F.unix_seconds(F.from_utc_timestamp(timestamp, zone)))


def local_hour(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the hour (0 to 23) of a timestamp in ``zone``."""
    seconds = F.pmod(F.unix_seconds(F.from_utc_timestamp(timestamp, zone)), F.lit(DAY))
    return F.floor(seconds / HOUR).cast("int")


def timestamp_from_local_time(
    day: ColumnOrName, seconds: Column | int, zone: str
) -> Column:
    """Build a timestamp from a date and wall-clock ``seconds`` after midnight in ``zone``."""
    local_seconds = F.unix_date(day).cast("bigint") * DAY + seconds
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone)


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing a timestamp."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def round_to_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to whole minutes, rounding half away from zero."""
    return F.round(column(seconds) / MINUTE).cast("bigint")


def try_epoch_to_timestamp(epoch: Column, per_second: int = 1) -> Column:
    """Convert an epoch value to a timestamp, returning null instead of failing on overflow."""
    micros_per_unit = 1_000_000 // per_second
    limit = (2**63 - 1) // micros_per_unit
    return F.timestamp_micros(
        F.when(epoch.between(-limit, limit), epoch) * micros_per_unit
    )


def clock_seconds(name: str) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` as seconds after midnight, or null if invalid.

    Hours may exceed 23.
    """
    return F.expr(
        rf"""CASE WHEN {name} RLIKE r'\A[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]\z' THEN
            int(substring_index({name}, ':', 1)) * {HOUR}
            + int(substring({name}, -5, 2)) * {MINUTE}
            + int(substring({name}, -2, 2)) END"""
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    text = column(text)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def calendar_date(text: ColumnOrName) -> Column:
    """Parse a date in ``yyyyMMdd`` or ``yyyy-MM-dd`` format, returning null if invalid."""
    return parse_iso_date(
        F.regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )


def iso_epoch_millis(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or datetime as epoch milliseconds, returning null if invalid.

    Fractional seconds are dropped. Values without an offset are assumed to be in UTC.
    """

    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_8601, group)
        return F.regexp_replace(extracted, r"\A\z", default)

    normalized = F.concat(
        extract_group(1, ""),
        F.lit("T"),
        extract_group(2, "00:00"),
        F.lit(":"),
        extract_group(3, "00"),
        extract_group(4, "Z"),
    )
    is_iso_format = column(text).rlike(_ISO_8601)
    return (
        F.unix_seconds(F.when(is_iso_format, normalized).try_cast("timestamp")) * 1000
    )
