"""Analytics jobs: approximate sketches, graph algorithms, bot classifier and volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import graph, learning, sketches
from forgepulse.session import shared_root, use_utc
from forgepulse.sources.tables import read_silver, read_table


def approx_distinct_actors_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active actors per UTC day (HyperLogLog)."""
    use_utc(spark)
    return sketches.approx_distinct_actors_daily(read_silver(spark, tables_dir))


def approx_top_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories with at least 1% of events, from one bounded-memory pass."""
    use_utc(spark)
    return sketches.approx_top_repos(read_silver(spark, tables_dir))


def approx_actor_activity_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of events per actor."""
    use_utc(spark)
    return sketches.approx_activity_quantiles(read_silver(spark, tables_dir))


def repo_co_activity_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of repositories linked by shared actors."""
    use_utc(spark)
    shared_root(spark)
    return graph.repo_components(read_silver(spark, tables_dir))


def actor_repo_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of actors and repositories on the who-acted-where graph."""
    use_utc(spark)
    shared_root(spark)
    return graph.actor_repo_pagerank(read_silver(spark, tables_dir))


def bot_actor_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-actor bot probability learned from manual reviews and activity features."""
    use_utc(spark)
    features = learning.actor_features(read_silver(spark, tables_dir))
    classifier = learning.train_bot_classifier(features, read_table(spark, tables_dir, "actor_labels"))
    return learning.score_actors(classifier, features)


def event_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly event volume per event type from the stored events' seasonal profile."""
    use_utc(spark)
    series = learning.hourly_type_series(read_silver(spark, tables_dir))
    return learning.forecast_hourly_volume(series)
