"""Scalar column expressions: classification rules, shares, time and name helpers."""

from forgepulse.functions.expressions import (
    CREATE_EVENT_TYPE,
    DEFAULT_BOT_PATTERN,
    EPOCH,
    WEEKDAY_NAMES,
    archive_hour_from_name,
    archive_name,
    day_of_week_index,
    day_of_week_name,
    epoch,
    hour_of_day,
    is_bot,
    is_create,
    is_org,
    month_back,
    percent,
    to_long_strict,
    to_utc_timestamp_strict,
)

__all__ = [
    "CREATE_EVENT_TYPE",
    "DEFAULT_BOT_PATTERN",
    "EPOCH",
    "WEEKDAY_NAMES",
    "archive_hour_from_name",
    "archive_name",
    "day_of_week_index",
    "day_of_week_name",
    "epoch",
    "hour_of_day",
    "is_bot",
    "is_create",
    "is_org",
    "month_back",
    "percent",
    "to_long_strict",
    "to_utc_timestamp_strict",
]
