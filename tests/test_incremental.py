"""Loads and gold refreshes over several batches, worked by hand.

The events below are made up for the test.  7 January 2024 is a Sunday.
"""

import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from forgepulse.operators.events import new_events
from forgepulse.operators.marks import mark_of
from forgepulse.plans.gold import summary_metrics
from forgepulse.plans.load import load_silver, plan_load
from forgepulse.plans.refresh import EVENT_DISTRIBUTION, TOP_ACTORS, GoldInputs, plan_refresh
from forgepulse.plans.store import EventStore
from forgepulse.schemas import (
    EVENT_DISTRIBUTION_SCHEMA,
    MARKS_SCHEMA,
    RAW_SCHEMA,
    SILVER_SCHEMA,
    TEMPORAL_PATTERNS_SCHEMA,
    leaderboard_schema,
)

STAMP = datetime(2024, 2, 1, tzinfo=timezone.utc)


def event(eid, etype, ts, actor, login, repo=None, name=None, org=None, org_login=None):
    doc = {"id": str(eid), "type": etype, "actor": {"id": actor, "login": login}}
    if ts is not None:
        doc["created_at"] = ts
    if repo is not None:
        doc["repo"] = {"id": repo, "name": name}
    if org is not None:
        doc["org"] = {"id": org, "login": org_login}
    return json.dumps(doc)


BATCH_1 = [
    event(101, "PushEvent", "2024-01-07T23:59:58Z", 1, "alice", 10, "acme/api", 100, "acme"),
    event(102, "PushEvent", "2024-01-07T23:59:59Z", 2, "helper[bot]", 10, "acme/api", 100, "acme"),
    event(103, "CreateEvent", "2024-01-08T00:00:00Z", 3, "abbott", 11, "abbott/dots"),
    event(104, "WatchEvent", "2024-01-08T00:30:00Z", 4, "BotMaster", 11, "abbott/dots"),
    event(104, "WatchEvent", "2024-01-08T00:30:00Z", 4, "BotMaster", 11, "abbott/dots"),
    None,
    "not json",
]
BATCH_2 = [
    event(103, "CreateEvent", "2024-01-08T00:00:00Z", 3, "abbott", 11, "abbott/dots"),
    event(105, "PushEvent", "2024-01-08T00:30:00Z", 1, "alice", 10, "acme/api", 100, "acme"),
    event(106, "IssuesEvent", "2024-01-07T12:00:00Z", 5, "carol", 12, "carol/site"),
    event(107, "PushEvent", "2024-01-08T01:00:00Z", 1, "alice-new", 10, "acme/api", 100, "acme"),
    event(108, "CreateEvent", None, 5, "carol"),
]


def raw_batch(spark, payloads, first_id=0):
    rows = [(first_id + i, 1, datetime(2024, 2, 1), "2024-01-08-0.json.gz", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def empty_inputs(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)

    return GoldInputs(
        marks=empty(MARKS_SCHEMA),
        event_distribution=empty(EVENT_DISTRIBUTION_SCHEMA),
        top_actors=empty(leaderboard_schema("actor_login")),
        top_repos=empty(leaderboard_schema("repo_name")),
        temporal_patterns=empty(TEMPORAL_PATTERNS_SCHEMA),
    )


@pytest.fixture()
def store(spark):
    return EventStore(spark, tempfile.mkdtemp(prefix="store-"))


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_batches_of_loads(spark, store):
    first = load_silver(store, raw_batch(spark, BATCH_1))
    assert first.appended_rows == 4
    assert rows_of(first.rejects, "raw_id", "reason") == [(6, "not_object")]
    second = load_silver(store, raw_batch(spark, BATCH_2, 100))
    assert second.appended_rows == 4
    assert sorted(r[0] for r in store.silver().select("event_id").collect()) == list(range(101, 109))


def test_gold_after_two_batches(spark, store):
    inputs = empty_inputs(spark)
    load_silver(store, raw_batch(spark, BATCH_1))
    run1 = plan_refresh(store, inputs, STAMP).run()
    mark = mark_of(run1.table("gold_marks"), "gold_event_distribution")
    assert spark.range(1).select(mark).first()[0] == datetime(2024, 1, 8, 0, 30)
    load_silver(store, raw_batch(spark, BATCH_2, 100))
    run2 = plan_refresh(store, inputs, STAMP).run()
    summary = {r.metric_name: (r.value, r.percentage) for r in run2.table("gold_summary_metrics").collect()}
    assert summary == {
        "Total Events": (8, None),
        "Distinct Actors": (5, None),
        "Distinct Repositories": (3, None),
        "Create Events": (1, None),
        "Bot Actors (Distinct)": (2, 40.0),
        "Bot Events (Total)": (2, 25.0),
        "Org Actors (Distinct)": (2, 40.0),
        "Org Events (Total)": (4, 50.0),
    }
    assert rows_of(run2.table("gold_event_distribution"), "event_type", "event_count", "percentage") == [
        ("CreateEvent", 1, 14.29), ("IssuesEvent", 1, 14.29), ("PushEvent", 4, 57.14), ("WatchEvent", 1, 14.29)
    ]
    cells = rows_of(run2.table("gold_temporal_patterns"), "hour_of_day", "day_of_week_index", "day_of_week_name",
                    "event_count")
    assert cells == [(0, 2, "Mon", 3), (1, 2, "Mon", 1), (12, 1, "Sun", 1), (23, 1, "Sun", 2)]
    marks = {r.table_name: r.last_processed_timestamp for r in run2.table("gold_marks").collect()}
    assert set(marks.values()) == {datetime(2024, 1, 8, 1, 0)} and len(marks) == 4


def test_event_time_progress_skips_late_and_equal_events(spark, store):
    inputs = empty_inputs(spark)
    args = dict(counters=[EVENT_DISTRIBUTION], with_summary=False, progress="event_time")
    load_silver(store, raw_batch(spark, BATCH_1))
    plan_refresh(store, inputs, STAMP, **args).run()
    load_silver(store, raw_batch(spark, BATCH_2, 100))
    run = plan_refresh(store, inputs, STAMP, **args).run()
    assert rows_of(run.table("gold_event_distribution"), "event_type", "event_count", "percentage") == [
        ("CreateEvent", 1, 20.0), ("PushEvent", 3, 60.0), ("WatchEvent", 1, 20.0)
    ]


def leaderboard_batches(spark):
    one = [event(i * 10 + j, "PushEvent", "2024-01-01T00:00:00Z", i, f"a{i:02d}") for i in range(1, 11)
           for j in range(5)]
    one += [event(110 + j, "PushEvent", "2024-01-01T00:00:00Z", 11, "a11") for j in range(4)]
    two = [event(200 + j, "PushEvent", "2024-01-02T00:00:00Z", 11, "a11") for j in range(4)]
    return raw_batch(spark, one), raw_batch(spark, two, 1000)


@pytest.mark.parametrize("retain", [None, 10])
def test_leaderboard_over_three_runs(spark, store, retain):
    inputs = empty_inputs(spark)
    args = dict(counters=[TOP_ACTORS], with_summary=False, retain=retain)
    b1, b2 = leaderboard_batches(spark)
    load_silver(store, b1)
    run1 = plan_refresh(store, inputs, STAMP, **args).run()
    board1 = rows_of(run1.table("gold_top_actors"), "rank", "actor_login", "event_count", "percentage_of_total")
    assert board1 == [(i, f"a{i:02d}", 5, 9.26) for i in range(1, 11)]
    load_silver(store, b2)
    run2 = plan_refresh(store, inputs, STAMP, **args).run()
    board2 = rows_of(run2.table("gold_top_actors"), "rank", "actor_login", "event_count", "percentage_of_total")
    run3 = plan_refresh(store, inputs, STAMP, **args).run()
    board3 = rows_of(run3.table("gold_top_actors"), "rank", "actor_login", "event_count", "percentage_of_total")
    if retain is None:
        assert board2 == [(1, "a11", 8, 13.79)] + [(i + 1, f"a{i:02d}", 5, 8.62) for i in range(1, 10)]
        assert board3 == board2
    else:
        assert board2 == board1
        assert board3 == [(i, f"a{i:02d}", 5, 10.0) for i in range(1, 11)]
        assert run3.state(TOP_ACTORS).count() == 10


def test_load_replay_after_a_stop_at_every_step(spark):
    raw = raw_batch(spark, BATCH_1 + BATCH_2)
    single = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
    load_silver(single, raw)
    want = rows_of(single.silver(), "event_id", "actor_login")
    steps = len(plan_load(EventStore(spark, tempfile.mkdtemp(prefix="store-")), raw).steps)
    for k in range(1, steps + 1):
        store = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
        plan_load(store, raw).run(upto=k)
        load_silver(store, raw)
        load_silver(store, raw)
        assert rows_of(store.silver(), "event_id", "actor_login") == want


def test_refresh_rerun_after_a_stop_counts_once(spark):
    inputs = empty_inputs(spark)
    single = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
    load_silver(single, raw_batch(spark, BATCH_1 + BATCH_2))
    want = rows_of(plan_refresh(single, inputs, STAMP).run().table("gold_event_distribution"),
                   "event_type", "event_count")
    for k in (1, 3, 5):
        store = EventStore(spark, tempfile.mkdtemp(prefix="store-"))
        load_silver(store, raw_batch(spark, BATCH_1 + BATCH_2))
        plan_refresh(store, inputs, STAMP).run(upto=k)
        got = plan_refresh(store, inputs, STAMP).run().table("gold_event_distribution")
        assert rows_of(got, "event_type", "event_count") == want


def summary_of(df):
    return rows_of(df, "metric_name", "value", "percentage")


def test_three_refreshes_equal_a_full_recount(spark, store):
    inputs = empty_inputs(spark)
    batches = [BATCH_1, BATCH_2, [event(109, "PushEvent", "2024-01-02T00:00:00Z", 1, "alice-bot", 13, "x/y")]]
    for i, batch in enumerate(batches):
        load_silver(store, raw_batch(spark, batch, 100 * i))
        run = plan_refresh(store, inputs, STAMP, counters=[]).run()
        assert summary_of(run.table("gold_summary_metrics")) == summary_of(summary_metrics(store.silver()))
    # the last batch is older than the mark, which never moves back
    assert {r.last_processed_timestamp for r in run.table("gold_marks").collect()} == {datetime(2024, 1, 8, 1, 0)}


def test_compaction_replaces_the_stored_events(spark):
    t = datetime(2024, 1, 1)
    base = spark.createDataFrame(
        [(1, "PushEvent", t, 1, "a", None, None, None, None), (1, "ForkEvent", t, 1, "a", None, None, None, None),
         (None, "PushEvent", t, 9, "z", None, None, None, None)], SILVER_SCHEMA)
    store = EventStore(spark, tempfile.mkdtemp(prefix="store-"), base)
    inputs = empty_inputs(spark)
    load_silver(store, raw_batch(spark, BATCH_1))
    plan_refresh(store, inputs, STAMP, counters=[]).run()
    before = store.silver().count()
    # a copy without its commit record changes nothing
    store.write(store.silver().limit(0), "compacted", 1, key="version")
    assert EventStore(spark, store.root, base).silver().count() == before == 7
    store.compact()
    store = EventStore(spark, store.root, base)
    assert rows_of(store.silver().where("event_id = 1"), "event_type") == [("ForkEvent",)]
    assert load_silver(store, raw_batch(spark, BATCH_1 + BATCH_2, 100)).appended_rows == 4
    assert sorted(r[0] for r in store.silver().select("event_id").collect()) == [1, *range(101, 109)]
    run = plan_refresh(store, inputs, STAMP, counters=[]).run()
    assert summary_of(run.table("gold_summary_metrics")) == summary_of(summary_metrics(store.silver()))


def test_loads_do_not_move_the_compacted_events(spark):
    t = datetime(2024, 1, 1)
    base = spark.createDataFrame([(i, "PushEvent", t, 1, "a", None, None, None, None) for i in range(500)], SILVER_SCHEMA)
    store = EventStore(spark, tempfile.mkdtemp(prefix="store-"), base)
    store.compact()
    load_silver(store, raw_batch(spark, BATCH_1))
    spark.sql(f"DROP TABLE {store._copy_table(1)}")  # as in a new session; the files stay
    copy, later = EventStore(spark, store.root, base).silver_parts()
    assert copy.count() == 500 and later.count() == store.commits("silver")[-1].rows
    batch = spark.range(490, 510).select(F.col("id").alias("event_id"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = new_events(batch.distinct(), copy, ranges=[(490, 509)])
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
        assert sorted(r[0] for r in fresh.collect()) == list(range(500, 510))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
