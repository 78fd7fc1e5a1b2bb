"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from forgepulse.jobs import gold, reports, stored
from forgepulse.plans import sketches
from forgepulse.sources.tables import read_silver


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def subqueries(plan: str) -> int:
    return len(set(re.findall(r"Subquery subquery#(\d+)", plan)))


def test_summary_has_no_row_expansion_and_one_scan_per_key(spark, sf001, capsys):
    plan = plan_of(gold.summary_metrics_job(spark, sf001), capsys)
    assert "Expand" not in plan
    assert "hashpartitioning(actor_id" in plan and "hashpartitioning(repo_id" in plan
    assert "partial_count" in plan


def test_leaderboard_limits_before_ranking(spark, sf001, capsys):
    plan = plan_of(gold.top_actors_job(spark, sf001), capsys)
    assert "TakeOrderedAndProject(limit=10" in plan
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
    assert subqueries(plan) == 1
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at" in plan


@pytest.mark.parametrize("job", [gold.event_distribution_job, gold.top_repos_job, gold.event_type_chart_job])
def test_grand_total_is_planned_once(spark, sf001, capsys, job):
    assert subqueries(plan_of(job(spark, sf001), capsys)) == 1


@pytest.mark.parametrize(
    "job", [gold.parse_events_job, gold.rejected_events_job, stored.load_report_job, reports.payload_field_quality_job]
)
def test_parsing_stays_in_the_jvm(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = plan_of(reports.daily_active_actors_job(spark, sf001), capsys)
    assert "ReadSchema: struct<created_at:timestamp,actor_id:bigint,actor_login:string>" in plan


def test_heavy_hitters_scan_once_in_the_jvm(spark, sf001, capsys):
    plan = plan_of(sketches.approx_top_repos(read_silver(spark, sf001)), capsys)
    assert plan.count("FileScan") == 1 and "Python" not in plan and "MapInPandas" not in plan
