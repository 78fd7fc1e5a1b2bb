"""Commits inside push events; the records are made up for the test."""

import json
from datetime import datetime

from forgepulse.plans.trends import repo_commit_activity
from forgepulse.schemas import RAW_SCHEMA


def push(event_id, repo, commits, at=None, kind="PushEvent"):
    return json.dumps({"id": event_id, "type": kind, "created_at": at, "repo": {"id": repo}, "payload": {"commits": commits}})


def test_commits_count_once_per_repository(spark):
    one, two = {"sha": "a1", "author": {"email": "x@y"}}, {"sha": "A1", "author": {"email": "X@y"}}
    payloads = [
        push(1, 10, [one, two], "2024-01-02T00:00:00Z"),
        push(1, 10, [one, two], "2024-01-02T00:00:00Z"),
        push(2, 10, [one, {"sha": 5, "author": {"email": "n@y"}}, {"sha": "b2"}, {"sha": "c3", "author": {"email": 7}}, None], "2024-01-01T00:00:00Z"),
        push(3, 11, [one]),
        push(4, 12, "none"),
        push(5, 13, [one], kind="WatchEvent"),
        push(None, 14, [one]),
        "not json",
        None,
    ]
    raw = spark.createDataFrame([(i, 1, datetime(2024, 2, 1), "f", p) for i, p in enumerate(payloads)], RAW_SCHEMA)
    got = sorted(tuple(r) for r in repo_commit_activity(raw).collect())
    assert got == [
        (10, 2, 4, 2, datetime(2024, 1, 1), datetime(2024, 1, 2)),
        (11, 1, 1, 1, None, None),
        (12, 1, 0, 0, None, None),
    ]


def test_commits_count_whatever_else_the_event_holds(spark):
    payloads = [
        '{"id":"1","x":1,"x":2,"type":"PushEvent","repo":{"id":1},"payload":{"commits":[{"sha":"a","n":1,"n":2},{"sha":"b","author":7}]}}',
        '{"id":"2","type":"PushEvent","repo":{"id":2},"payload":{"commits":[{"sha":"a","author":{"email":"e"}},5,"{\\"sha\\":\\"b\\"}",[1]]}}',
    ]
    raw = spark.createDataFrame([(i, 1, datetime(2024, 2, 1), "f", p) for i, p in enumerate(payloads)], RAW_SCHEMA)
    assert sorted(r[:4] for r in repo_commit_activity(raw).collect()) == [(1, 1, 2, 0), (2, 1, 1, 1)]
