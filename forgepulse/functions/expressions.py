"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring that marks a login as automated: case-sensitive, anywhere in the login.
DEFAULT_BOT_PATTERN = "bot"

# The event type that counts as creating something.
CREATE_EVENT_TYPE = "CreateEvent"

# Start of time for high-water marks and the lower bound of counted event times.
EPOCH = "1970-01-01 00:00:00"

# Weekday names in Spark's dayofweek order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# A JSON integer or a string holding only a base-10 integer.
INTEGER_TEXT = r"\A-?[0-9]+\z"

# ISO-8601 date, or date-time with 'T' or a space, optional fraction and optional zone.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Hourly archive names: padded month and day, unpadded hour.
ARCHIVE_NAME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    """The epoch as a timestamp literal, the initial high-water mark."""
    return F.lit(EPOCH).cast("timestamp")


def is_bot(login: str | Column = "actor_login", pattern: str = DEFAULT_BOT_PATTERN) -> Column:
    """True when the login contains ``pattern`` (case-sensitive); NULL login is not a bot."""
    return F.coalesce(F.contains(col(login), F.lit(pattern)), F.lit(False))


def is_org(org_id: str | Column = "org_id") -> Column:
    """True when the event was made in an organisation's repository."""
    return col(org_id).isNotNull()


def is_create(event_type: str | Column = "event_type") -> Column:
    """True when the event type is exactly ``CreateEvent``."""
    return F.coalesce(col(event_type) == F.lit(CREATE_EVENT_TYPE), F.lit(False))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * n / d rounded half-up to two decimals, exactly, as a DOUBLE.

    The rounding is done in integer arithmetic, ``(20000 n + d) div 2d``
    hundredths, so no binary or truncated decimal intermediate can move a
    value across a rounding boundary.  A zero or NULL denominator gives NULL.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    hundredths = F.call_function("div", n * F.lit(20000) + d, d * F.lit(2))
    return F.when(d > 0, hundredths / F.lit(100.0)).cast("double")


def to_long_strict(text: str | Column) -> Column:
    """Parse an id: a base-10 integer (optionally negative), else NULL."""
    t = col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def to_utc_timestamp_strict(text: str | Column) -> Column:
    """Parse an ISO-8601 date or date-time; zone-less times are UTC; else NULL.

    The zone is made explicit before the cast, so the result does not depend
    on the session time zone.
    """
    t = col(text)
    with_zone = (
        F.when(t.rlike(ISO_DATE), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(ISO_DATE_TIME) & t.rlike(ZONE_SUFFIX), t)
        .when(t.rlike(ISO_DATE_TIME), F.concat(t, F.lit("Z")))
    )
    return with_zone.try_cast("timestamp")


def hour_of_day(ts: str | Column = "created_at") -> Column:
    return F.hour(col(ts)).cast("int")


def day_of_week_index(ts: str | Column = "created_at") -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(col(ts)).cast("int")


def day_of_week_name(ts: str | Column = "created_at") -> Column:
    """Three-letter English weekday name, 'Sun' ... 'Sat'."""
    return F.dayname(col(ts))


def month_back(ts: str | Column, months: int = 1) -> Column:
    """Same day and time ``months`` calendar months earlier, day clamped to month end."""
    if months == 0:
        return col(ts)
    return F.timestamp_add("MONTH", F.lit(-months), col(ts))


def archive_name(hour: str | Column) -> Column:
    """Hourly archive file name, e.g. ``2025-02-28-5.json.gz``."""
    return F.concat(F.date_format(col(hour), "yyyy-MM-dd-H"), F.lit(".json.gz"))


def is_archive_name(name: str | Column) -> Column:
    """Whether a file is named exactly like an hourly archive: a real date and an hour without padding."""
    return F.coalesce(archive_name(archive_hour_from_name(name)) == col(name), F.lit(False))


def archive_hour_from_name(name: str | Column) -> Column:
    """The UTC hour an archive name stands for, or NULL for other names."""
    n = col(name)
    day = F.regexp_extract(n, ARCHIVE_NAME, 1)
    hour = F.regexp_extract(n, ARCHIVE_NAME, 2)
    start = F.concat(day, F.lit("T00:00:00Z")).try_cast("timestamp")
    return F.when(
        n.rlike(ARCHIVE_NAME) & (hour.cast("int") < 24),
        F.timestamp_add("HOUR", hour.cast("int"), start),
    )
