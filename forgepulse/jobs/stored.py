"""Jobs that load stored events and refresh gold tables in a store under the shared folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.plans.backlog import catch_up
from forgepulse.plans.load import load_report, load_silver, plan_load
from forgepulse.plans.refresh import (
    EVENT_DISTRIBUTION,
    TEMPORAL_PATTERNS,
    TOP_ACTORS,
    TOP_REPOS,
    GoldInputs,
    RefreshRun,
    plan_refresh,
)
from forgepulse.plans.store import EventStore
from forgepulse.plans.withdrawal import withdraw_day
from forgepulse.session import new_work_dir, run_time, use_utc
from forgepulse.sources.bronze import read_bronze_csv, write_bronze_csv
from forgepulse.sources.tables import read_marks, read_raw, read_silver, read_table

# Loads of the two-run leaderboard replay: raw records extracted before this instant form load 1.
TWO_RUN_CUTOFF = datetime(2025, 4, 24, tzinfo=timezone.utc)


def open_store(spark: SparkSession, tables_dir: str, purpose: str, with_base: bool = True) -> EventStore:
    """A fresh store whose stored events start as the dataset's silver table."""
    use_utc(spark)
    base = read_silver(spark, tables_dir) if with_base else None
    return EventStore(spark, new_work_dir(spark, purpose), base, fresh=True)


def gold_inputs(spark: SparkSession, tables_dir: str) -> GoldInputs:
    return GoldInputs(
        marks=read_marks(spark, tables_dir),
        event_distribution=read_table(spark, tables_dir, "gold_event_distribution"),
        top_actors=read_table(spark, tables_dir, "gold_top_actors"),
        top_repos=read_table(spark, tables_dir, "gold_top_repos"),
        temporal_patterns=read_table(spark, tables_dir, "gold_temporal_patterns"),
    )


def bronze_to_silver_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw records into the stored events; returns the appended batch as written."""
    store = open_store(spark, tables_dir, "silver-load")
    return load_silver(store, read_raw(spark, tables_dir)).appended


def silver_first_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load into a store with no stored events table: it is created, then filled."""
    store = open_store(spark, tables_dir, "silver-first-load", with_base=False)
    return load_silver(store, read_raw(spark, tables_dir)).appended


def load_preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` appended rows with the smallest event ids, read from the written batch."""
    store = open_store(spark, tables_dir, "silver-preview")
    appended = load_silver(store, read_raw(spark, tables_dir)).appended
    return appended.orderBy("event_id").limit(n)


def load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting of loading the raw records against the stored events."""
    use_utc(spark)
    return load_report(read_raw(spark, tables_dir), read_silver(spark, tables_dir))


def silver_load_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, replay the load, then replay it again after a stop before the commit.

    The stored table must end as after a single load: the replays append
    nothing.  Returns the stored events table at the end.
    """
    store = open_store(spark, tables_dir, "silver-replay")
    raw = read_raw(spark, tables_dir)
    load_silver(store, raw)
    load_silver(store, raw)
    stopped = plan_load(store, raw)
    stopped.run(upto=len(stopped.steps) - 1)
    load_silver(store, raw)
    return store.silver()


def silver_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored events by a copy with one row per event id, and return them."""
    store = open_store(spark, tables_dir, "silver-compaction")
    store.compact()
    return store.silver()


def _load_and_refresh(spark: SparkSession, tables_dir: str, purpose: str, **refresh_args) -> RefreshRun:
    store = open_store(spark, tables_dir, purpose)
    load_silver(store, read_raw(spark, tables_dir))
    return plan_refresh(store, gold_inputs(spark, tables_dir), run_time(), **refresh_args).run()


def silver_to_gold_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then one full gold refresh; returns the marks as written last."""
    return _load_and_refresh(spark, tables_dir, "gold-refresh").table("gold_marks")


def combined_summary_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary metrics over stored events plus the load's rows, as the refresh writes them."""
    run = _load_and_refresh(spark, tables_dir, "gold-summary", counters=[])
    return run.table("gold_summary_metrics")


def incremental_event_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then add the new events to the stored per-type counters."""
    run = _load_and_refresh(
        spark, tables_dir, "gold-distribution", counters=[EVENT_DISTRIBUTION], with_summary=False
    )
    return run.table("gold_event_distribution")


def incremental_top_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then merge the new events into the actor counters; top ten with shares."""
    run = _load_and_refresh(spark, tables_dir, "gold-actors", counters=[TOP_ACTORS], with_summary=False)
    return run.table("gold_top_actors").drop("last_updated")


def incremental_top_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then merge the new events into the repository counters; top ten with shares."""
    run = _load_and_refresh(spark, tables_dir, "gold-repos", counters=[TOP_REPOS], with_summary=False)
    return run.table("gold_top_repos").drop("last_updated")


def incremental_temporal_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then add the new events to the hour-by-weekday counters."""
    run = _load_and_refresh(
        spark, tables_dir, "gold-temporal", counters=[TEMPORAL_PATTERNS], with_summary=False
    )
    return run.table("gold_temporal_patterns")


def event_time_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type counters refreshed by the high-water-mark rule: late events never count."""
    run = _load_and_refresh(
        spark,
        tables_dir,
        "gold-event-time",
        counters=[EVENT_DISTRIBUTION],
        with_summary=False,
        progress="event_time",
    )
    return run.table("gold_event_distribution").drop("last_updated")


def _two_run_leaderboard(spark: SparkSession, tables_dir: str, counter, purpose: str) -> DataFrame:
    store = open_store(spark, tables_dir, purpose)
    raw = read_raw(spark, tables_dir)
    cutoff = F.lit(TWO_RUN_CUTOFF).cast("timestamp")
    inputs = gold_inputs(spark, tables_dir)
    run = None
    for load in (raw.where(F.col("extracted_at") < cutoff), raw.where(~(F.col("extracted_at") < cutoff))):
        load_silver(store, load)
        run = plan_refresh(
            store, inputs, run_time(), counters=[counter], with_summary=False, retain=10
        ).run()
    return run.table(counter.table).drop("last_updated")


def truncated_top_actors_two_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads with the actor leaderboard state cut to ten rows after each run."""
    return _two_run_leaderboard(spark, tables_dir, TOP_ACTORS, "two-run-actors")


def truncated_top_repos_two_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads with the repository leaderboard state cut to ten rows after each run."""
    return _two_run_leaderboard(spark, tables_dir, TOP_REPOS, "two-run-repos")


def _gold_state(run: RefreshRun) -> list:
    names = ["gold_summary_metrics", "gold_event_distribution", "gold_top_actors", "gold_top_repos",
             "gold_temporal_patterns", "gold_marks"]
    out = []
    for name in names:
        df = run.table(name)
        keep = [c for c in df.columns if c not in ("last_updated", "last_update_time")]
        out.append(sorted(df.select(*keep).collect(), key=repr))
    return out


def gold_refresh_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that a refresh stopped after any of its writes and rerun ends as one run.

    For every k, a refresh is stopped after its k-th write and then rerun to
    completion, in a gold area of its own over the same load.  Each final
    state (stamps aside) must equal that of one uninterrupted refresh, else
    the job fails.  Returns the final marks.
    """
    store = open_store(spark, tables_dir, "gold-restart")
    load_silver(store, read_raw(spark, tables_dir))
    inputs = gold_inputs(spark, tables_dir)
    stamp = run_time()
    single = plan_refresh(store, inputs, stamp, area="gold").run()
    expected = _gold_state(single)
    writes = len(single.steps) - 1

    def stop_and_rerun(k: int) -> bool:
        # Each scenario uses a gold area of its own, so they can run as concurrent jobs.
        area = f"gold_stop_{k}"
        plan_refresh(store, inputs, stamp, area=area).run(upto=k)
        rerun = plan_refresh(store, inputs, stamp, area=area).run()
        return rerun.run_id == single.run_id and _gold_state(rerun) == expected

    with ThreadPoolExecutor(max_workers=3) as pool:
        results = list(pool.map(stop_and_rerun, range(1, writes + 1)))
    failed = [k for k, ok in zip(range(1, writes + 1), results) if not ok]
    if failed:
        raise RuntimeError(f"gold refresh stopped after writes {failed} did not converge to one run")
    return single.table("gold_marks")


def bronze_csv_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all raw records as CSV objects with a header, then read them back typed."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'bronze-csv')}/bronze"
    write_bronze_csv(read_raw(spark, tables_dir), path)
    return read_bronze_csv(spark, path)


def backlog_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw records day by day and refresh the gold tables after each; one report row per load."""
    store = open_store(spark, tables_dir, "backlog")
    return catch_up(store, read_raw(spark, tables_dir), gold_inputs(spark, tables_dir), run_time())


def archive_withdrawal_job(spark: SparkSession, tables_dir: str, day: date = date(2025, 3, 20)) -> DataFrame:
    """Load and refresh, then withdraw one day's archives and take their events out of the gold tables; returns the changed events."""
    store = open_store(spark, tables_dir, "withdrawal")
    inputs = gold_inputs(spark, tables_dir)
    load_silver(store, read_raw(spark, tables_dir))
    plan_refresh(store, inputs, run_time()).run()
    changed = withdraw_day(store, day)
    plan_refresh(store, inputs, run_time()).run()
    return changed
