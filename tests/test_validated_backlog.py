"""Checked dashboards and the daily backlog; all rows are made up for the test."""

import json
from collections import Counter
from datetime import datetime, timedelta

from forgepulse.plans import gold
from forgepulse.plans.backlog import catch_up
from forgepulse.plans.load import load_silver
from forgepulse.plans.refresh import GoldInputs
from forgepulse.plans.store import EventStore
from forgepulse.plans.validated import current, plan_validated_refresh
from forgepulse.schemas import MARKS_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA

AT = datetime(2025, 3, 1, 12)


def event(event_id, login="ann", kind="PushEvent", org=None):
    return (event_id, kind, AT, 1, login, 10, "a/b", org, None)


def run(steps):
    for step in steps:
        step()


def test_quarantine_splits_rows_exactly(spark, tmp_path):
    good = [event(1), event(2, "ann"), event(3, "", org=5)]
    bad = [
        (*event(2, "bob"), "duplicate", None),
        (*event(2, "ann"), "duplicate", None),
        (None, None, AT, None, "x", 10, "a/b", None, None, "incomplete", "event_id,event_type,actor_id"),
        (1, "PushEvent", None, 1, "ann", 10, None, None, None, "incomplete", "created_at,repo_name"),
        (None,) * 9 + ("incomplete", "event_id,event_type,created_at,actor_id,actor_login,repo_id,repo_name"),
    ]
    store = EventStore(spark, str(tmp_path))
    events = spark.createDataFrame(good + [row[:9] for row in bad], SILVER_SCHEMA)
    run(plan_validated_refresh(store, events))
    assert Counter(map(tuple, current(store, "quarantine").collect())) == Counter(bad)
    assert Counter(map(tuple, current(store, "passing").collect())) == Counter(good)
    assert current(store, "headline_counts").first().value == 3
    run(plan_validated_refresh(store, current(store, "passing")))
    assert current(store, "quarantine").count() == 0


def test_a_stop_before_the_record_leaves_the_old_tiles(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    run(plan_validated_refresh(store, spark.createDataFrame([event(1)], SILVER_SCHEMA)))
    more = spark.createDataFrame([event(1), event(2, kind="WatchEvent")], SILVER_SCHEMA)
    run(plan_validated_refresh(store, more)[:-1])
    again = EventStore(spark, str(tmp_path))
    assert [current(again, "headline_counts").first().value, current(again, "event_type_chart").count()] == [1, 1]
    run(plan_validated_refresh(again, more))
    assert [current(again, "headline_counts").first().value, current(again, "event_type_chart").count()] == [2, 2]


def inputs(spark):
    def empty(columns):
        return spark.createDataFrame([], f"{columns}, event_count long, last_updated timestamp")

    cells = empty("hour_of_day int, day_of_week_index int, day_of_week_name string")
    boards = [empty(f"{key} string") for key in ("event_type", "actor_login", "repo_name")]
    return GoldInputs(spark.createDataFrame([], MARKS_SCHEMA), *boards, cells)


def test_backlog_resumes_after_any_stop(spark, tmp_path):
    def record(raw_id, event_id, day, hours):
        payload = {"id": event_id, "type": "PushEvent", "created_at": (AT + timedelta(hours=hours)).isoformat(), "actor": {"id": 1, "login": "ann"}}
        return (raw_id, 1, AT + timedelta(days=day), "f", json.dumps(payload))

    rows = [record(1, 1, 0, 0), record(2, 2, 0, 5), record(3, 2, 1, 5), record(4, 3, 1, 4), record(5, 4, 1, 9), record(6, 9, 3, 1), (7, 1, AT + timedelta(days=3), "f", None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    base = spark.createDataFrame([event(9), event(9), event(None)], SILVER_SCHEMA)
    day = AT.date()
    expected = [(day, 2, 2, 1, 5), (day + timedelta(days=1), 3, 2, 1, 7), (day + timedelta(days=3), 2, 0, 0, 7)]
    root = str(tmp_path / "store")
    for steps in (1, 2, 1, None):  # stops after a load, after a refresh and between
        report = catch_up(EventStore(spark, root, base), raw, inputs(spark), AT, stop_after=steps)
    assert sorted(map(tuple, report.collect())) == expected
    store = EventStore(spark, root, base)
    assert [c.covers for c in store.commits("gold")] == [1, 2, 3]
    single = load_silver(EventStore(spark, str(tmp_path / "single"), base), raw).appended
    assert sorted(r.event_id for r in store.silver_batches().collect()) == sorted(r.event_id for r in single.collect()) == [1, 2, 3, 4]
    counted = store.read("gold/gold_event_distribution", 3, key="snapshot").collect()
    assert [(r.event_type, r.event_count) for r in counted] == [("PushEvent", 4)]
    assert gold.event_type_counts(store.silver_batches()).first()["event_count"] == 4
