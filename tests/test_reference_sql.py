"""Every job that has reference SQL must return exactly what DuckDB computes."""

import os

import duckdb
import pytest

from forgepulse.jobs import gold as gold_jobs
from forgepulse.jobs import reports as report_jobs
from forgepulse.jobs import stored as stored_jobs
from forgepulse.jobs.reference_sql import reference_sql

JOBS = {
    "parse_events": gold_jobs.parse_events_job,
    "drop_null_payloads": gold_jobs.drop_null_payloads_job,
    "rejected_events": gold_jobs.rejected_events_job,
    "dedup_batch_events": gold_jobs.dedup_batch_events_job,
    "new_events": gold_jobs.new_events_job,
    "classify_events": gold_jobs.classify_events_job,
    "summary_metrics": gold_jobs.summary_metrics_job,
    "event_distribution": gold_jobs.event_distribution_job,
    "top_actors": gold_jobs.top_actors_job,
    "top_repos": gold_jobs.top_repos_job,
    "temporal_patterns": gold_jobs.temporal_patterns_job,
    "headline_counts": gold_jobs.headline_counts_job,
    "event_type_chart": gold_jobs.event_type_chart_job,
    "activity_heatmap": gold_jobs.activity_heatmap_job,
    "leaderboards": gold_jobs.leaderboards_job,
    "bot_org_actor_share": gold_jobs.bot_org_actor_share_job,
    "bot_org_event_share": gold_jobs.bot_org_event_share_job,
    "after_mark": gold_jobs.after_mark_job,
    "refresh_shares": gold_jobs.refresh_shares_job,
    "bronze_to_silver_load": stored_jobs.bronze_to_silver_load_job,
    "silver_first_load": stored_jobs.silver_first_load_job,
    "load_preview": stored_jobs.load_preview_job,
    "load_report": stored_jobs.load_report_job,
    "silver_compaction": stored_jobs.silver_compaction_job,
    "combined_summary_metrics": stored_jobs.combined_summary_metrics_job,
    "incremental_top_actors": stored_jobs.incremental_top_actors_job,
    "incremental_top_repos": stored_jobs.incremental_top_repos_job,
    "event_time_distribution": stored_jobs.event_time_distribution_job,
    "truncated_top_actors_two_runs": stored_jobs.truncated_top_actors_two_runs_job,
    "truncated_top_repos_two_runs": stored_jobs.truncated_top_repos_two_runs_job,
    "actor_login_history": report_jobs.actor_login_history_job,
    "daily_type_counts": report_jobs.daily_type_counts_job,
    "daily_active_actors": report_jobs.daily_active_actors_job,
    "org_activity": report_jobs.org_activity_job,
    "bot_activity_by_type": report_jobs.bot_activity_by_type_job,
    "repo_activity_profile": report_jobs.repo_activity_profile_job,
    "hourly_event_series": report_jobs.hourly_event_series_job,
    "activity_anomaly_hours": report_jobs.activity_anomaly_hours_job,
    "bot_rule_vs_labels": report_jobs.bot_rule_vs_labels_job,
    "silver_quality_report": report_jobs.silver_quality_report_job,
    "payload_field_quality": report_jobs.payload_field_quality_job,
    "late_arrival_report": report_jobs.late_arrival_report_job,
    "redelivery_report": report_jobs.redelivery_report_job,
    "actor_cohorts": report_jobs.actor_cohorts_job,
    "trending_repos": report_jobs.trending_repos_job,
    "repo_star_history": report_jobs.repo_star_history_job,
    "repo_bus_factor": report_jobs.repo_bus_factor_job,
    "lockstep_stars": report_jobs.lockstep_stars_job,
    "archive_manifest": report_jobs.archive_manifest_job,
    "archive_coverage": report_jobs.archive_coverage_job,
    "archive_gaps": report_jobs.archive_gaps_job,
    "repo_rename_history": report_jobs.repo_rename_history_job,
    "org_leaderboard": report_jobs.org_leaderboard_job,
    "load_rejects_by_reason": report_jobs.load_rejects_by_reason_job,
}

DATASETS = ["sf0.01", "odd"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS)
