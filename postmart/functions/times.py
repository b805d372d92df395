"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400

# An ISO-8601 datetime in extended or basic format, but not a mix. The capture groups are year,
# month, day, hour, minute, second, fraction and offset.
_ISO_TIME = (
    r"\A(?!0000)(?=\d{4}-\d\d-\d\d.\d\d:\d\d(?!\d)|\d{8}.\d{4}(?!:))"
    r"(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_date(dt: datetime) -> date:
    """Return the UTC date of ``dt``."""
    return to_utc(dt).date()


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.lit(to_utc(dt))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` holding the UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def format_iso(timestamp: Column | str) -> Column:
    """Format as ISO-8601 (``2025-06-01T08:23:11+00:00``), with six fractional digits if nonzero."""
    seconds = F.substring_index(to_utc_timestamp_ntz(timestamp).cast("string"), ".", 1)
    micros = F.pmod(F.unix_micros(timestamp), 1_000_000)
    fraction = F.when(micros != 0, F.lpad(micros.cast("string"), 6, "0"))
    iso_base = F.replace(seconds, F.lit(" "), F.lit("T"))
    return F.concat(
        F.coalesce(F.concat(iso_base, F.lit("."), fraction), iso_base), F.lit("+00:00")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 datetime, assuming UTC if it has no offset; null if invalid."""
    is_canonical = text.rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
    )
    extended = F.regexp_replace(text, _ISO_TIME, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    with_seconds = F.replace(extended, F.lit(":."), F.lit(":00."))
    with_zone = F.regexp_replace(with_seconds, r"(\.\d+)\z", "$1Z")
    return (
        F.when(is_canonical, text)
        .when(text.rlike(_ISO_TIME), with_zone)
        .try_cast("timestamp")
    )
