"""Report jobs: activity profiles, data quality, ingestion accounting and archive coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.parse import parse_events, rejected_events
from forgepulse.plans import community, reports, trends
from forgepulse.session import use_utc
from forgepulse.sources import archives
from forgepulse.sources.landed import archive_completeness, broken_archives, inspect_objects
from forgepulse.sources.tables import read_raw, read_silver, read_table


def actor_login_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login each actor id used, with first and last time seen."""
    use_utc(spark)
    return reports.actor_login_history(read_silver(spark, tables_dir))


def daily_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct actors per UTC day and event type."""
    use_utc(spark)
    return reports.daily_type_counts(read_silver(spark, tables_dir))


def daily_active_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: events, active actors, repositories and bot actors."""
    use_utc(spark)
    return reports.daily_active_actors(read_silver(spark, tables_dir))


def org_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per organisation id."""
    use_utc(spark)
    return reports.org_activity(read_silver(spark, tables_dir))


def bot_activity_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct actors per event type, split by the bot rule."""
    use_utc(spark)
    return reports.bot_activity_by_type(read_silver(spark, tables_dir))


def repo_activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository id: latest name, events, actors, pushes, first and last event."""
    use_utc(spark)
    return reports.repo_activity_profile(read_silver(spark, tables_dir))


def hourly_event_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly event counts over stored events."""
    use_utc(spark)
    return reports.hourly_event_series(read_silver(spark, tables_dir))


def activity_anomaly_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours more than three deviations from their hour-of-day mean."""
    use_utc(spark)
    return reports.activity_anomaly_hours(reports.hourly_event_series(read_silver(spark, tables_dir)))


def bot_rule_vs_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors per (manual label, login rule) pair."""
    use_utc(spark)
    return reports.bot_rule_vs_labels(read_table(spark, tables_dir, "actor_labels"))


def silver_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation of the stored events table."""
    use_utc(spark)
    return reports.silver_quality_report(read_silver(spark, tables_dir))


def payload_field_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per needed JSON field: present, missing and unusable counts."""
    use_utc(spark)
    return reports.payload_field_quality(read_raw(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: rows created before its hour and the greatest lateness."""
    use_utc(spark)
    parsed = parse_events(read_raw(spark, tables_dir), keep=("raw_id", "source_file"))
    return reports.late_arrival_report(parsed)


def redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest run: raw rows, distinct records and events, and already stored events."""
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    parsed = parse_events(raw, keep=("sync_id",))
    return reports.redelivery_report(raw, parsed, read_silver(spark, tables_dir))


def archive_manifest_job(spark: SparkSession, tables_dir: str, months_back: int = 1) -> DataFrame:
    """The archive each ingest run fetches (same hour, one calendar month back)."""
    use_utc(spark)
    return archives.archive_manifest(read_table(spark, tables_dir, "ingest_runs"), months_back)


def archive_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each archive some run asked for: runs, landed objects and status."""
    use_utc(spark)
    manifest = archives.archive_manifest(read_table(spark, tables_dir, "ingest_runs"))
    return archives.archive_coverage(manifest, read_table(spark, tables_dir, "landed_files"))


def archive_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive hours in the fetched range that no run fetched."""
    use_utc(spark)
    return archives.archive_gaps(archives.archive_manifest(read_table(spark, tables_dir, "ingest_runs")))


def repo_rename_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository ids seen under more than one name, with each name's first and last event."""
    use_utc(spark)
    return reports.repo_rename_history(read_silver(spark, tables_dir))


def org_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten organisations with most events and their share of all organisation events."""
    use_utc(spark)
    return reports.org_leaderboard(read_silver(spark, tables_dir))


def load_rejects_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw records per archive file and reason."""
    use_utc(spark)
    return reports.rejects_by_reason(rejected_events(read_raw(spark, tables_dir)))


def actor_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors by week of first event, with their activity in each later week."""
    use_utc(spark)
    return trends.actor_cohorts(read_silver(spark, tables_dir))


def trending_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten repositories that gained most active people from one week to the next."""
    use_utc(spark)
    return trends.trending_repos(read_silver(spark, tables_dir))


def repo_commit_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes, commits and commit authors per repository, from the raw records."""
    use_utc(spark)
    return trends.repo_commit_activity(read_raw(spark, tables_dir))


def archive_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed archives that are broken or much shorter than is usual for their hour of day."""
    use_utc(spark)
    return archive_completeness(inspect_objects(read_table(spark, tables_dir, "archive_objects")))


def broken_archive_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that landed broken, their fault and the whole copy of the archive, if there is one."""
    use_utc(spark)
    return broken_archives(inspect_objects(read_table(spark, tables_dir, "archive_objects")))


def repo_star_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars gained per repository and day, and the total so far."""
    use_utc(spark)
    return community.repo_star_history(read_silver(spark, tables_dir))


def repo_bus_factor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few people made half of each repository's pushes."""
    use_utc(spark)
    return community.repo_bus_factor(read_silver(spark, tables_dir))


def lockstep_stars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars per repository that accounts gave in lockstep, a sign that they were bought."""
    use_utc(spark)
    return community.lockstep_stars(read_silver(spark, tables_dir))
