"""Output columns and types of the jobs, which downstream tables and dashboards rely on."""

import pytest

from forgepulse.jobs import gold, reports, stored

SILVER = ("event_id:bigint,event_type:string,created_at:timestamp,actor_id:bigint,actor_login:string,"
          "repo_id:bigint,repo_name:string,org_id:bigint,org_login:string")
EXPECTED = {
    gold.parse_events_job: "raw_id:bigint," + SILVER,
    gold.rejected_events_job: "raw_id:bigint,source_file:string,payload:string,reason:string",
    gold.dedup_batch_events_job: SILVER + ",copies:bigint",
    gold.summary_metrics_job: "metric_name:string,value:bigint,percentage:double",
    gold.event_distribution_job: "event_type:string,event_count:bigint,percentage:double",
    gold.top_actors_job: "rank:bigint,actor_login:string,event_count:bigint,percentage_of_total:double",
    gold.temporal_patterns_job: "hour_of_day:int,day_of_week_index:int,day_of_week_name:string,event_count:bigint",
    gold.event_type_chart_job: "position:bigint,event_type:string,event_count:bigint,percentage:double",
    gold.leaderboards_job: "board:string,rank:bigint,name:string,event_count:bigint,percentage_of_total:double",
    gold.classify_events_job: "event_id:bigint,actor_login:string,is_bot:boolean,is_org:boolean,is_create:boolean",
    gold.seed_marks_job: "table_name:string,last_processed_timestamp:timestamp,last_update_time:timestamp",
    stored.load_report_job: ("null_payloads:bigint,parsed_rows:bigint,rejected_rows:bigint,duplicate_rows:bigint,"
                             "stored_rows:bigint,appended_rows:bigint"),
    reports.daily_active_actors_job: "day:date,events:bigint,active_actors:bigint,active_repos:bigint,bot_actors:bigint",
    reports.hourly_event_series_job: "hour_start:timestamp,events:bigint",
    reports.activity_anomaly_hours_job: "hour_start:timestamp,events:bigint,expected:double,z:double",
    reports.late_arrival_report_job: ("source_file:string,archive_hour:timestamp,rows:bigint,late_rows:bigint,"
                                      "max_lateness_seconds:bigint"),
    reports.archive_coverage_job: "file_name:string,runs:bigint,objects:bigint,max_size_bytes:bigint,status:string",
    reports.silver_quality_report_job: ("rows:bigint,null_event_ids:bigint,all_null_rows:bigint,duplicate_rows:bigint,"
                                        "conflicting_ids:bigint,null_created_at:bigint,null_repo_id:bigint"),
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda j: j.__name__)
def test_job_schema(spark, sf0001, job):
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in job(spark, sf0001).schema.fields)
    assert got == EXPECTED[job]
