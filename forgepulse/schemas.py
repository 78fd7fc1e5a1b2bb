"""Typed schemas of every table the jobs read or write."""

from pyspark.sql import types as T

# The nine typed event columns of the stored events (silver) table.
SILVER_COLUMNS = [
    "event_id",
    "event_type",
    "created_at",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
    "org_login",
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("org_login", T.StringType()),
    ]
)

# Columns that decide which copy of an event id is kept, compared left to right.
COPY_ORDER = SILVER_COLUMNS[1:]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_id", T.LongType()),
        T.StructField("sync_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

MARKS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_processed_timestamp", T.TimestampType()),
        T.StructField("last_update_time", T.TimestampType()),
    ]
)

EVENT_DISTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)


def leaderboard_schema(key: str) -> T.StructType:
    """Schema of a ranked leaderboard keyed by ``key`` (a login or a repo name)."""
    return T.StructType(
        [
            T.StructField("rank", T.LongType()),
            T.StructField(key, T.StringType()),
            T.StructField("event_count", T.LongType()),
            T.StructField("percentage_of_total", T.DoubleType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    )


TEMPORAL_PATTERNS_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week_index", T.IntegerType()),
        T.StructField("day_of_week_name", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("percentage", T.DoubleType()),
    ]
)

# Names of the four incrementally maintained gold tables, as used in the marks table.
INCREMENTAL_TABLES = [
    "gold_event_distribution",
    "gold_top_actors",
    "gold_top_repos",
    "gold_temporal_patterns",
]
