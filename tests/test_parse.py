"""Parsing raw JSON events into typed columns, rejects and payload quality."""

from datetime import datetime

from forgepulse.operators.parse import drop_null_payloads, parse_events, rejected_events
from forgepulse.plans.reports import payload_field_quality
from forgepulse.schemas import RAW_SCHEMA

# Made-up raw records for the test, including deliberately broken payloads.
GOOD = (
    '{"id":"101","type":"PushEvent","created_at":"2024-01-07T23:59:58Z",'
    '"actor":{"id":1,"login":"alice"},"repo":{"id":10,"name":"acme/api"},"org":{"id":100,"login":"acme"},'
    '"payload":{"commits":[{"message":"fix \\"quoted\\", comma\\nnewline"}]}}'
)
PAYLOADS = [
    (1, GOOD),
    (2, '{"id":102,"type":"WatchEvent","created_at":"2024-01-08 00:30:00","actor":{"id":"2","login":"b\\u00f6t"}}'),
    (3, '{"id":"x","type":"PushEvent"}'),
    (4, '{"id":"1.5"}'),
    (5, '{"id":"103","type":"PushEvent","created_at":"2024-01-08","actor":"someone"}'),
    (6, '{"id":"104","created_at":"yesterday","repo":{"id":"r1","name":"a/b"}}'),
    (7, GOOD[:60]),
    (8, "[]"),
    (9, "{}"),
    (10, "null"),
    (11, ""),
    (12, "not json"),
    (13, None),
    (14, '{"id":"105","created_at":"2024-01-01T01:00:00+02:00","org":null}'),
]


def raw(spark):
    rows = [(rid, 7, datetime(2024, 2, 1), "2024-01-08-0.json.gz", p) for rid, p in PAYLOADS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_parse_events_fields(spark):
    got = {r["raw_id"]: r for r in parse_events(raw(spark)).collect()}
    assert 13 not in got and len(got) == 13
    g = got[1]
    assert (g.event_id, g.event_type, g.created_at, g.actor_id, g.actor_login) == (
        101, "PushEvent", datetime(2024, 1, 7, 23, 59, 58), 1, "alice"
    )
    assert (g.repo_id, g.repo_name, g.org_id, g.org_login) == (10, "acme/api", 100, "acme")
    assert (got[2].event_id, got[2].actor_id, got[2].actor_login) == (102, 2, "böt")
    assert got[2].created_at == datetime(2024, 1, 8, 0, 30)
    assert got[3].event_id is None and got[3].event_type == "PushEvent"
    assert got[4].event_id is None
    assert (got[5].event_id, got[5].actor_id, got[5].actor_login) == (103, None, None)
    assert got[5].created_at == datetime(2024, 1, 8)
    assert (got[6].created_at, got[6].repo_id, got[6].repo_name) == (None, None, "a/b")
    assert got[14].created_at == datetime(2023, 12, 31, 23)
    for rid in (7, 8, 9, 10, 11, 12):
        assert all(got[rid][c] is None for c in got[rid].__fields__ if c != "raw_id")


def test_drop_null_payloads_keeps_empty_and_broken_text(spark):
    kept = {r["raw_id"] for r in drop_null_payloads(raw(spark)).collect()}
    assert kept == {rid for rid, p in PAYLOADS if p is not None}


def test_rejects_carry_a_reason(spark):
    got = {r["raw_id"]: r["reason"] for r in rejected_events(raw(spark)).collect()}
    assert got == {3: "bad_id", 4: "bad_id", 7: "not_object", 8: "not_object", 9: "bad_id",
                   10: "not_object", 11: "not_object", 12: "not_object"}


def test_payload_field_quality_counts(spark):
    got = {r["field"]: r for r in payload_field_quality(raw(spark)).collect()}
    objects = 8  # records 1, 2, 3, 4, 5, 6, 9 and 14
    for row in got.values():
        assert row.present + row.missing == objects
        assert row.invalid_payloads == 5
    assert (got["id"].present, got["id"].unusable) == (7, 2)
    assert (got["created_at"].present, got["created_at"].unusable) == (5, 1)
    assert (got["actor.id"].present, got["actor.login"].present) == (2, 2)
    assert (got["repo.id"].present, got["repo.id"].unusable) == (2, 1)
    assert got["org.id"].present == 1


def test_parse_reads_only_needed_columns(spark, sf001, capsys):
    parse_events(spark.read.parquet(f"{sf001}/raw_events.parquet")).select("event_id").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<payload:string>" in plan
    assert "PushedFilters: [IsNotNull(payload)]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_only_one_complete_object_is_an_event(spark):
    good = ['{"id":"1"}', '\n {"id":"1"} \t', '{"id":1,"actor":"x","repo":[1]}', '{"id":"1","payload":{"a":[{"b":"}"}]}}']
    # deliberately corrupted text, made up for the test
    bad = [
        '{"id":"1"} trailing', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"}]', "{'id':'3'}", '{"id":"8","x":NaN}',
        '{"id":"1"}],"end":true,"x":[', '{"id":"1"}],"events":[{"id":"2"}', '{"id":"1"},{"end":"1"', '{"id":"1"},{"end":"1"}',
        '{"id":"1"', "", "[]", "null", '"{}"', '[{"id":"1"}]', "not json", "1",
    ]
    rows = parse_events(spark.createDataFrame(list(enumerate(good + bad)), "raw_id long, payload string")).collect()
    assert {r.raw_id: r.event_id for r in rows} == {k: 1 if k < len(good) else None for k in range(len(good + bad))}


def test_a_quoted_object_is_no_object(spark):
    payload = '{"id":"1","actor":"{\\"id\\":9}","repo":{"id":3,"name":"r"},"org":{"id":{"a":1},"login":"o"}}'
    row = parse_events(spark.createDataFrame([(1, payload)], "raw_id long, payload string")).first()
    assert (row.event_id, row.actor_id, row.repo_id, row.repo_name, row.org_login) == (1, None, 3, "r", "o")


def test_names_that_are_no_strings_are_null(spark):
    payloads = [
        '{"id":"1","type":5,"actor":{"id":2,"login":{"a":1}},"repo":{"id":3,"name":["r"]},"org":{"id":4,"login":true}}',
        '{"id":"1","type":"5","actor":{"id":2,"login":"{\\"a\\":1}"},"repo":{"id":3,"name":""},"org":{"id":4,"login":"o"}}',
    ]
    rows = parse_events(spark.createDataFrame(list(enumerate(payloads)), "raw_id long, payload string")).orderBy("raw_id").collect()
    names = [(r.event_type, r.actor_login, r.repo_name, r.org_login) for r in rows]
    assert names == [(None, None, None, None), ("5", '{"a":1}', "", "o")]
    assert {(r.actor_id, r.repo_id, r.org_id) for r in rows} == {(2, 3, 4)}


def test_field_quality_tells_unusable_names_from_missing_ones(spark):
    payloads = ['{"id":"1","type":5}', '{"id":"1","type":null}', '{"id":"1"}', '{"id":"1","type":"PushEvent"}']
    rows = payload_field_quality(spark.createDataFrame(list(enumerate(payloads)), "raw_id long, payload string")).collect()
    assert [(r.present, r.missing, r.unusable) for r in rows if r.field == "type"] == [(2, 2, 1)]
