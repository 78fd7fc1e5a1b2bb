"""Dashboard refresh: rebuild the nine tiles' datasets from the latest gold snapshot."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from forgepulse.jobs.stored import gold_inputs, open_store
from forgepulse.plans import dashboards
from forgepulse.plans.load import load_silver
from forgepulse.plans.refresh import RefreshRun, plan_refresh
from forgepulse.plans.store import EventStore
from forgepulse.plans.validated import current, plan_validated_refresh
from forgepulse.session import run_time
from forgepulse.sources.tables import read_raw, read_silver


def dashboard_datasets(run: RefreshRun) -> dict[str, DataFrame]:
    """The datasets behind the tiles, from the gold tables one refresh wrote."""
    summary = run.table("gold_summary_metrics")
    return {
        "headline_counts": dashboards.headline_counts(summary),
        "event_type_chart": dashboards.event_type_chart(run.table("gold_event_distribution")),
        "activity_heatmap": dashboards.activity_heatmap(run.table("gold_temporal_patterns")),
        "leaderboards": dashboards.leaderboards(run.table("gold_top_actors"), run.table("gold_top_repos")),
        "bot_org_actor_share": dashboards.bot_org_actor_share(summary),
        "bot_org_event_share": dashboards.bot_org_event_share(summary),
    }


def refresh_dashboards(store: EventStore, run: RefreshRun) -> DataFrame:
    """Write every dashboard dataset as snapshot ``run.run_id``; returns (dataset, rows)."""
    spark = store.spark

    def publish(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        store.write(df.coalesce(1), f"dashboards/{name}", run.run_id, key="snapshot")
        return name, store.read(f"dashboards/{name}", run.run_id, key="snapshot").count()

    # The datasets are small and independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(publish, dashboard_datasets(run).items()))
    return spark.createDataFrame(counts, "dataset string, rows long")


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw records, refresh the gold tables, then rebuild the dashboard datasets."""
    store = open_store(spark, tables_dir, "dashboards")
    load_silver(store, read_raw(spark, tables_dir))
    run = plan_refresh(store, gold_inputs(spark, tables_dir), run_time()).run()
    return refresh_dashboards(store, run)


def validated_dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the dashboards from the stored events that pass the checks; returns the quarantined rows."""
    store = open_store(spark, tables_dir, "validated-dashboards", with_base=False)
    for step in plan_validated_refresh(store, read_silver(spark, tables_dir)):
        step()
    return current(store, "quarantine")
