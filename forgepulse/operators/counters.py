"""Keyed counters: counting, additive merges, shares and top-k ranking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.expressions import epoch, percent


def after_epoch(events: DataFrame, ts: str = "created_at") -> DataFrame:
    """Rows with an event time after the epoch; NULL times drop out."""
    return events.where(F.col(ts) > epoch())


def count_by(df: DataFrame, keys: list[str | Column], name: str = "event_count") -> DataFrame:
    """Rows per key; a NULL key is one ordinary group.

    Partial aggregation before the shuffle absorbs hot keys: a key holding a
    third of all rows still sends one partial count per map task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_counts(
    state: DataFrame,
    delta: DataFrame,
    keys: list[str],
    stamp: datetime,
    carry: list[str] | None = None,
    count: str = "event_count",
    stamp_col: str = "last_updated",
) -> DataFrame:
    """Additive upsert of ``delta`` counts into ``state`` counts.

    Keys present in both get the sum and the new stamp; keys only in the
    delta are inserted with the new stamp; keys only in the state keep their
    count and their old stamp.  NULL keys are one group on both sides (the
    grouping treats NULL as a value), and several state rows with the same
    key are merged into one.  ``carry`` names non-key columns taken along
    (the largest value wins, e.g. the weekday name of a cell).
    """
    carry = carry or []
    old = state.select(
        *keys, *carry, F.col(count).cast("long").alias(count), F.col(stamp_col), F.lit(False).alias("_new")
    )
    new = delta.select(
        *keys,
        *carry,
        F.col(count).cast("long").alias(count),
        F.lit(None).cast("timestamp").alias(stamp_col),
        F.lit(True).alias("_new"),
    )
    merged = (
        old.unionByName(new)
        .groupBy(*keys)
        .agg(
            *[F.max(c).alias(c) for c in carry],
            F.sum(count).alias(count),
            F.max(stamp_col).alias("_old_stamp"),
            F.max("_new").alias("_touched"),
        )
    )
    return merged.select(
        *keys,
        *carry,
        F.col(count),
        F.when(F.col("_touched"), F.lit(stamp).cast("timestamp"))
        .otherwise(F.col("_old_stamp"))
        .alias(stamp_col),
    )


def with_shares(
    counts: DataFrame, count: str = "event_count", share: str = "percentage"
) -> DataFrame:
    """Add each row's share of the grand total of ``count``.

    The total is an uncorrelated scalar subquery: Spark evaluates it once,
    reusing the counts' shuffle, and inlines the value; the counts are never
    re-shuffled or joined.  A zero total gives NULL shares.
    """
    total = counts.agg(F.sum(count)).scalar()
    # Bound to a column once: Catalyst keeps that projection, so the subquery
    # is planned once rather than at every use inside ``percent``.
    with_total = counts.withColumn("_total", total)
    return with_total.withColumn(share, percent(F.col(count), F.col("_total"))).drop("_total")


def top_k(
    counts: DataFrame,
    key: str,
    k: int = 10,
    count: str = "event_count",
    share: str = "percentage_of_total",
    total: Column | None = None,
) -> DataFrame:
    """The ``k`` largest counts with rank 1..k and share of the total.

    Ties go by ``key`` ascending (code point order), NULL last.  The limit is
    applied before ranking (a per-partition top-k merged on one task, not a
    global sort), so only k rows reach the single-partition window.  The
    total is taken over all counts before the cut (a scalar subquery) unless
    ``total`` is given.
    """
    order = [F.col(count).desc(), F.col(key).asc_nulls_last()]
    if total is None:
        total = counts.agg(F.sum(count)).scalar()
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.withColumn("_total", total).select(
        F.col("rank"),
        F.col(key),
        F.col(count).cast("long").alias(count),
        percent(F.col(count), F.col("_total")).alias(share),
    )
