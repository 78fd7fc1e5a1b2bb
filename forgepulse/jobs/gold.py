"""Jobs over stored events: parsing views, gold products and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import parse as parsing
from forgepulse.operators.counters import with_shares
from forgepulse.operators.events import new_events, smallest_copy
from forgepulse.operators.marks import advance_marks, after_mark, seed_marks
from forgepulse.plans import dashboards, gold
from forgepulse.session import run_time, use_utc
from forgepulse.sources.tables import read_marks, read_raw, read_silver, read_table


def parse_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records flattened into the nine typed event columns, with the raw id."""
    use_utc(spark)
    return parsing.parse_events(read_raw(spark, tables_dir))


def drop_null_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that carry a payload, unchanged."""
    use_utc(spark)
    return parsing.drop_null_payloads(read_raw(spark, tables_dir))


def rejected_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that cannot become stored events, with the reason."""
    use_utc(spark)
    return parsing.rejected_events(read_raw(spark, tables_dir))


def dedup_batch_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A parsed load reduced to one row per event id, with the number of copies."""
    use_utc(spark)
    parsed = parsing.parse_events(read_raw(spark, tables_dir))
    return smallest_copy(parsed, with_copies=True)


def new_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed raw rows whose event id is not stored yet (NULL ids kept)."""
    use_utc(spark)
    parsed = parsing.parse_events(read_raw(spark, tables_dir))
    return new_events(parsed, read_silver(spark, tables_dir))


def classify_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored event flagged as bot, organisation and create event."""
    use_utc(spark)
    return gold.classify_events(read_silver(spark, tables_dir))


def summary_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight headline metrics with shares over all stored events."""
    use_utc(spark)
    return gold.summary_metrics(read_silver(spark, tables_dir))


def event_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count and share per event type over stored events."""
    use_utc(spark)
    return gold.event_distribution(read_silver(spark, tables_dir))


def top_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active logins with count and share of all events."""
    use_utc(spark)
    return gold.top_actors(read_silver(spark, tables_dir))


def top_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active repository names with count and share of all events."""
    use_utc(spark)
    return gold.top_repos(read_silver(spark, tables_dir))


def temporal_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts per UTC hour of day and weekday."""
    use_utc(spark)
    return gold.temporal_patterns(read_silver(spark, tables_dir))


def headline_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles: total events, contributors and repositories."""
    use_utc(spark)
    return dashboards.headline_counts(gold.summary_metrics(read_silver(spark, tables_dir)))


def bot_org_actor_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile: share of actors that are bots and that act in organisations."""
    use_utc(spark)
    return dashboards.bot_org_actor_share(gold.summary_metrics(read_silver(spark, tables_dir)))


def bot_org_event_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile: events by bots and by organisations with shares of all events."""
    use_utc(spark)
    return dashboards.bot_org_event_share(gold.summary_metrics(read_silver(spark, tables_dir)))


def event_type_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type distribution with display positions."""
    use_utc(spark)
    return dashboards.event_type_chart(gold.event_distribution(read_silver(spark, tables_dir)))


def activity_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday by hour matrix of event counts (seven rows, h0..h23)."""
    use_utc(spark)
    return dashboards.activity_heatmap(gold.temporal_cells(read_silver(spark, tables_dir)))


def leaderboards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top contributors and top repositories stacked in one table."""
    use_utc(spark)
    silver = read_silver(spark, tables_dir)
    return dashboards.leaderboards(gold.top_actors(silver), gold.top_repos(silver))


def seed_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marks table with an epoch mark added for every incremental table lacking one."""
    use_utc(spark)
    return seed_marks(read_marks(spark, tables_dir), run_time())


def after_mark_job(spark: SparkSession, tables_dir: str, table: str = "gold_top_repos") -> DataFrame:
    """Stored events strictly newer than one gold table's mark."""
    use_utc(spark)
    return after_mark(read_silver(spark, tables_dir), read_marks(spark, tables_dir), table)


def advance_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks moved to the latest stored event time, never backwards."""
    use_utc(spark)
    return advance_marks(read_marks(spark, tables_dir), read_silver(spark, tables_dir), run_time())


def refresh_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every share of the stored event counter table recomputed from its counts."""
    use_utc(spark)
    state = read_table(spark, tables_dir, "gold_event_distribution")
    return with_shares(state.drop("percentage")).select(
        "event_type", "event_count", "percentage", "last_updated"
    )
