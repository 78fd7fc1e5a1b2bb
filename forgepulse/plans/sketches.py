"""Bounded-memory approximations: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_actors_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct actors per UTC day with HyperLogLog++ (``rsd`` relative error).

    Each task keeps one fixed-size register array per day, so memory does
    not grow with the number of actors; small counts are near exact.
    """
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("approx_actors"))
    )


def heavy_hitters(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    max_share_excluded: float = 0.005,
    counters: int = 100_000,
) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, in one pass.

    Each task keeps a frequent-items sketch of at most ``counters`` entries,
    whose estimates are off by a few N / ``counters``.  Keys are reported when
    their estimate reaches the midpoint of ``max_share_excluded`` and
    ``min_share`` of N, so every key with at least ``min_share`` is reported
    and none below ``max_share_excluded`` is, given that error is smaller than
    half the gap.  Few keys can reach the midpoint, which bounds the result.
    """
    cut = (min_share + max_share_excluded) / 2.0
    most = min(counters, int(2 / cut))
    rows = df.where(F.col(key).isNotNull())
    top = rows.agg(F.call_function("approx_top_k", key, F.lit(most), F.lit(counters)).alias("top"), F.count(key).alias("n"))
    found = top.select("n", F.inline("top").alias("item", "count"))
    return found.where(F.col("count") >= F.lit(cut) * F.col("n")).select(
        F.col("item").alias(key), F.col("count").cast("double").alias("approx_events")
    )


def approx_top_repos(events: DataFrame) -> DataFrame:
    """Repositories holding at least 1% of the events with a repository name."""
    return heavy_hitters(events, "repo_name")


def approx_activity_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of events per actor (rank error at most n / ``accuracy``).

    Per-actor counts come from a keyed aggregation (partial counts absorb a
    hot actor); the percentiles from a Greenwald-Khanna style summary of
    bounded size per task.
    """
    per_actor = events.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    qs = F.percentile_approx("c", list(quantiles), accuracy)
    picked = per_actor.agg(qs.alias("v"))
    return picked.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                F.col("v").cast("array<double>").alias("events"),
            )
        )
    )
