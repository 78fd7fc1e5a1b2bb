"""Withdrawn archives leave the store as if they had never been loaded. The events are made up for the test."""

import json
import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from forgepulse.jobs.stored import gold_inputs
from forgepulse.plans import store as stores
from forgepulse.plans.load import load_silver
from forgepulse.plans.refresh import TOP_ACTORS, merged_parts, plan_refresh, state_parts
from forgepulse.plans.store import EventStore
from forgepulse.plans.withdrawal import withdraw_day
from forgepulse.schemas import RAW_SCHEMA
from forgepulse.sources.tables import read_raw, read_silver
from table_rows import canonical, data_root

STAMP = datetime(2024, 2, 1, tzinfo=timezone.utc)
GOLD = ["gold_summary_metrics", "gold_event_distribution", "gold_top_actors", "gold_top_repos", "gold_temporal_patterns"]


def rows(df):
    return canonical(df.drop("last_updated").collect())


def raw(spark, *records):
    """Records of (archive day, event id, login)."""
    made = [
        (i, 1, datetime(2024, 2, 1), f"2024-01-{day:02}-0.json.gz",
         json.dumps({"id": eid, "type": "PushEvent", "created_at": f"2024-01-{day:02}T01:00:00Z", "actor": {"id": eid % 5, "login": login}, "repo": {"id": eid % 3, "name": "r"}}))
        for i, (day, eid, login) in enumerate(records)
    ]
    return spark.createDataFrame(made, RAW_SCHEMA)


def test_withdrawal_over_several_loads(spark, sf0001):
    inputs = gold_inputs(spark, sf0001)
    first = [(1, 1, "a"), (2, 2, "b"), (1, 3, "z"), (2, 3, "c"), (1, 4, "a")]
    second = [(3, 4, "d"), (1, 5, "e"), (3, 6, "f")]
    third = [(1, 7, "g"), (4, 1, "h")]
    store = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
    load_silver(store, raw(spark, *first))
    plan_refresh(store, inputs, STAMP).run()
    load_silver(store, raw(spark, *second))
    before = store.silver().count()
    changed = withdraw_day(store, date(2024, 1, 1))
    assert before == 6
    assert {(r.event_id, r.actor_login, r.change) for r in changed.collect()} == {(1, "a", "removed"), (3, "z", "replaced"), (4, "a", "replaced"), (5, "e", "removed")}
    assert rows(withdraw_day(store, date(2024, 1, 1))) == rows(changed)
    plan_refresh(store, inputs, STAMP).run()
    load_silver(store, raw(spark, *third))
    last = plan_refresh(EventStore(spark, store.root), inputs, STAMP).run()

    clean = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
    for batch in (first, second, third):
        load_silver(clean, raw(spark, *[r for r in batch if r[0] != 1]))
    expected = plan_refresh(clean, inputs, STAMP).run()
    assert rows(store.silver()) == rows(clean.silver())
    for table in GOLD:
        assert rows(last.table(table)) == rows(expected.table(table)), table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_withdrawn_day_equals_a_load_without_it(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    given, base = read_raw(spark, folder), read_silver(spark, folder)
    day = "2025-03-20"
    every, without, store = (EventStore(spark, tempfile.mkdtemp(prefix="store-"), base) for _ in range(3))
    before = {r.event_id: r for r in load_silver(every, given).appended.collect()}
    kept = given.where(~F.coalesce(F.startswith("source_file", F.lit(f"{day}-")), F.lit(False)))
    after = {r.event_id: r for r in load_silver(without, kept).appended.collect()}
    load_silver(store, given)
    changed = withdraw_day(store, date.fromisoformat(day)).collect()
    expected = {(*r, "replaced" if i in after else "removed") for i, r in before.items() if after.get(i) != r}
    assert {tuple(r) for r in changed} == expected and len(changed) == len(expected)
    assert rows(store.silver_batches(after=0)) == rows(without.silver_batches(after=0))


def test_parts_of_a_state_cover_every_run_once():
    held = {3: {3}}
    for run in range(4, 60):
        held[run] = {run}.union(*[held[part] for part in merged_parts(run, 3)])
        parts = [held[part] for part in state_parts(run, 3)]
        assert len(parts) <= 7 and sorted(r for part in parts for r in part) == list(range(3, run + 1))


def test_small_loads_leave_the_counts_in_place(spark, sf0001):
    store = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
    inputs = gold_inputs(spark, sf0001)
    load_silver(store, raw(spark, *[(1 + i % 9, i, f"user{i % 400}") for i in range(1000)]))
    plan_refresh(store, inputs, STAMP, counters=[TOP_ACTORS]).run()
    load_silver(store, raw(spark, (2, 5000, "user1")))
    run = plan_refresh(store, inputs, STAMP, counters=[TOP_ACTORS]).run()
    written = spark.read.parquet(store.path("gold/gold_top_actors_state", run.run_id, "snapshot"))
    assert [(r.actor_login, r.event_count) for r in written.collect()] == [("user1", 1)]
    assert run.state(TOP_ACTORS).where("actor_login = 'user1'").first().event_count == 4


def test_log_segments_keep_what_counts(spark, monkeypatch):
    monkeypatch.setattr(stores, "SEGMENT_RECORDS", 4)
    root = tempfile.mkdtemp(prefix="store-")
    store = EventStore(spark, root)
    for load in range(1, 8):
        store.write(raw(spark).selectExpr("raw_id AS event_id"), "silver", load)
        store.commit("silver", load, rows=load)
        if load == 2:
            store.commit("gold", 1, covers=2)
    again = EventStore(spark, root)
    assert again.last_id("silver") == 7 and again.commits("silver")[-1].rows == 7
    assert again.commits("gold")[-1].covers == 2
    assert sum(len(again.commits(kind)) for kind in ("silver", "gold", "store")) <= 4 + 3
