"""Work off a backlog of raw records, one daily load after another.

The store's commit log is the ledger.  A first record notes which loads were
there before; the k-th day is then the k-th load after them, and the k-th
refresh the one that covers it.  A run that was stopped finds the first day
without its load or refresh and goes on there.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.plans.load import plan_load
from forgepulse.plans.refresh import GoldInputs, plan_refresh
from forgepulse.plans.store import EventStore
from forgepulse.schemas import SILVER_SCHEMA


def backlog_days(raw: DataFrame) -> list[tuple[date, int]]:
    """(day, raw rows) of every load: one row per UTC date of ``extracted_at``, earliest first."""
    counts = raw.groupBy(F.to_date("extracted_at").alias("day")).count()
    return [(row["day"], row["count"]) for row in counts.orderBy("day").collect()]


def catch_up(store: EventStore, raw: DataFrame, inputs: GoldInputs, stamp: datetime, stop_after: int | None = None) -> DataFrame:
    """Load every day that is not loaded yet and refresh the gold tables after each; returns the report.

    ``stop_after`` ends the run after so many loads and refreshes, as a stop
    between two of them would.  Call again with the same ``raw`` to go on.
    """
    if not store.silver_exists():
        store.create_silver()
    if not store.commits("backlog"):
        loads = store.commits("silver")
        store.commit("backlog", 1, covers=loads[-1].id if loads else 0)
    first = store.commits("backlog")[0].covers + 1
    days, done = backlog_days(raw), 0
    for load, (day, _) in enumerate(days, first):
        refreshed = [c.covers for c in store.commits("gold")]
        steps = []
        if load > store.last_id("silver"):
            steps.append(lambda day=day: plan_load(store, raw.where(F.to_date("extracted_at") == F.lit(day))).run())
        if not refreshed or refreshed[-1] < load:
            steps.append(lambda: plan_refresh(store, inputs, stamp).run())
        for step in steps:
            if done == stop_after:
                return backlog_report(store, days, first)
            step()
            done += 1
    return backlog_report(store, days, first)


def backlog_report(store: EventStore, days: list[tuple[date, int]], first: int) -> DataFrame:
    """(load_day, raw_rows, appended_rows, late_rows, stored_rows) of each finished load.

    Late rows were created no later than the latest event stored before their
    load.  Rows are read once per load; only one row per load is ranked.
    """
    spark = store.spark
    last = store.last_id("silver")
    loads = spark.createDataFrame(
        [(n, day, rows) for n, (day, rows) in enumerate(days, first) if n <= last], "batch_id long, load_day date, raw_rows long"
    )
    schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    appended = spark.read.schema(schema).parquet(f"{store.root}/silver") if last >= 0 else spark.createDataFrame([], schema)
    appended = appended.join(F.broadcast(loads.select("batch_id")), "batch_id", "left_semi")
    before = store.silver(before=first)
    stored, latest = before.agg(F.count("*")).scalar(), before.agg(F.max("created_at")).scalar()
    each = appended.groupBy("batch_id").agg(F.count("*").alias("rows"), F.max("created_at").alias("latest"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    known = (
        loads.join(each, "batch_id", "left")
        .withColumns(
            {
                "seen": F.greatest(latest, F.max("latest").over(earlier)),
                "stored_rows": stored + F.coalesce(F.sum("rows").over(upto), F.lit(0)),
            }
        )
    )
    late = (
        appended.join(F.broadcast(known.select("batch_id", "seen")), "batch_id")
        .groupBy("batch_id")
        .agg(F.count_if(F.col("created_at") <= F.col("seen")).alias("late_rows"))
    )
    zero = F.lit(0).cast("long")
    return known.join(late, "batch_id", "left").select(
        "load_day", "raw_rows", F.coalesce("rows", zero).alias("appended_rows"), F.coalesce("late_rows", zero).alias("late_rows"), "stored_rows"
    )
