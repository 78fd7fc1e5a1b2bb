"""Datasets behind the nine dashboard tiles, derived from the gold products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.expressions import WEEKDAY_NAMES
from forgepulse.plans.gold import METRIC_LABELS

HEADLINE_METRICS = METRIC_LABELS[:3]
ACTOR_SHARE_METRICS = [METRIC_LABELS[4], METRIC_LABELS[6]]
EVENT_SHARE_METRICS = [METRIC_LABELS[5], METRIC_LABELS[7]]


def headline_counts(summary: DataFrame) -> DataFrame:
    """Tiles: total events, contributors and repositories."""
    return summary.where(F.col("metric_name").isin(HEADLINE_METRICS)).select("metric_name", "value")


def bot_org_actor_share(summary: DataFrame) -> DataFrame:
    """Tile: share of actors that are bots and share acting in organisations."""
    return summary.where(F.col("metric_name").isin(ACTOR_SHARE_METRICS)).select(
        "metric_name", "value", "percentage"
    )


def bot_org_event_share(summary: DataFrame) -> DataFrame:
    """Tile: events by bots and by organisations, with shares of all events."""
    return summary.where(F.col("metric_name").isin(EVENT_SHARE_METRICS)).select(
        "metric_name", "value", "percentage"
    )


def event_type_chart(distribution: DataFrame) -> DataFrame:
    """Event type distribution with a display position.

    Positions run 1..n by count descending, ties by type ascending, NULL
    type last.  The distribution has one row per event type, a small and
    bounded set, so the single-partition window is cheap.
    """
    order = Window.orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())
    return distribution.select(
        F.row_number().over(order).cast("long").alias("position"),
        "event_type",
        "event_count",
        "percentage",
    )


def activity_heatmap(cells: DataFrame) -> DataFrame:
    """Weekday by hour matrix: seven rows, columns h0..h23, zero for empty cells.

    One aggregation over the (at most 168) cells with a conditional sum per
    hour; a seven-row weekday frame is left-joined so that weekdays without
    events still appear.
    """
    spark = cells.sparkSession
    days = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(WEEKDAY_NAMES)],
        "day_of_week_index int, day_of_week_name string",
    )
    hours = [
        F.sum(F.when(F.col("hour_of_day") == h, F.col("event_count"))).alias(str(h)) for h in range(24)
    ]
    matrix = cells.groupBy("day_of_week_index").agg(*hours)
    columns = [F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h}") for h in range(24)]
    return days.join(matrix, "day_of_week_index", "left").select(
        "day_of_week_index", "day_of_week_name", *columns
    )


def leaderboards(actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Top contributors and top repositories stacked in one table (``board`` column)."""
    a = actors.select(
        F.lit("actors").alias("board"),
        "rank",
        F.col("actor_login").alias("name"),
        "event_count",
        "percentage_of_total",
    )
    r = repos.select(
        F.lit("repos").alias("board"),
        "rank",
        F.col("repo_name").alias("name"),
        "event_count",
        "percentage_of_total",
    )
    return a.unionByName(r)
