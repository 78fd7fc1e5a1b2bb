"""High-water marks of the incremental gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.expressions import epoch
from forgepulse.schemas import INCREMENTAL_TABLES, MARKS_SCHEMA


def _wanted(spark: SparkSession, tables: list[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in tables], "table_name string")


def seed_marks(
    marks: DataFrame, stamp: datetime, tables: list[str] | None = None
) -> DataFrame:
    """Give each incremental table an epoch mark unless it already has a row.

    Existing rows pass unchanged, even with a NULL mark.  Names are compared
    exactly.  Seeding twice adds nothing more.
    """
    tables = tables or INCREMENTAL_TABLES
    spark = marks.sparkSession
    missing = _wanted(spark, tables).join(
        marks.select("table_name").where(F.col("table_name").isNotNull()), "table_name", "left_anti"
    )
    seeded = missing.select(
        "table_name",
        epoch().alias("last_processed_timestamp"),
        F.lit(stamp).cast("timestamp").alias("last_update_time"),
    )
    return marks.select(*MARKS_SCHEMA.names).unionByName(seeded)


def mark_of(marks: DataFrame, table: str) -> Column:
    """The mark of one table as a constant, or the epoch when the row or its value is absent.

    It travels in microseconds, so no local time zone can move it.
    """
    mark = marks.where(F.col("table_name") == F.lit(table)).agg(F.unix_micros(F.max("last_processed_timestamp"))).first()[0]
    return F.timestamp_micros(F.lit(mark or 0).cast("long"))


def after_mark(events: DataFrame, marks: DataFrame, table: str = "gold_top_repos") -> DataFrame:
    """Events strictly newer than ``table``'s mark; NULL times drop out.

    The mark is read first and applied as a literal, so the comparison
    reaches the Parquet scan as a pushed filter instead of a subquery.
    """
    return events.where(F.col("created_at") > mark_of(marks, table))


def latest_event_time(events: DataFrame) -> Column:
    """The latest non-NULL ``created_at`` as a scalar subquery."""
    return events.agg(F.max("created_at")).scalar()


def advance_marks(
    marks: DataFrame,
    events: DataFrame,
    stamp: datetime,
    tables: list[str] | None = None,
    latest: Column | None = None,
) -> DataFrame:
    """Move each incremental table's mark to the latest event time, never back.

    The new mark is the greatest of the latest event time and the old mark
    (an absent row or a NULL mark counts as the epoch), so it never becomes
    NULL.  Other rows of ``marks`` are returned unchanged.  ``latest`` may
    pass the latest time as a column (e.g. a scalar subquery).
    """
    tables = tables or INCREMENTAL_TABLES
    spark = marks.sparkSession
    if latest is None:
        latest = latest_event_time(events)
    wanted = _wanted(spark, tables)
    old = marks.select("table_name", F.col("last_processed_timestamp").alias("_old"))
    moved = (
        wanted.join(old, "table_name", "left")
        .groupBy("table_name")
        .agg(F.max("_old").alias("_old"))
        .select(
            "table_name",
            F.greatest(F.coalesce(F.col("_old"), epoch()), F.coalesce(latest, epoch())).alias(
                "last_processed_timestamp"
            ),
            F.lit(stamp).cast("timestamp").alias("last_update_time"),
        )
    )
    others = marks.join(wanted, "table_name", "left_anti").select(*MARKS_SCHEMA.names)
    return others.unionByName(moved)
