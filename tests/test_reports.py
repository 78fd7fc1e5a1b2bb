"""Reports on small hand-built event tables (made up for the test)."""

from datetime import datetime

from forgepulse.plans.reports import org_leaderboard, repo_rename_history
from forgepulse.schemas import SILVER_SCHEMA

T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)
ROWS = [
    (1, "PushEvent", T1, 1, "a", 10, "acme/old", 100, "acme"),
    (2, "PushEvent", T2, 1, "a", 10, "acme/new", 100, "acme"),
    (3, "PushEvent", T3, 2, "b", 10, "acme/new", 100, "Acme"),
    (4, "PushEvent", T3, 2, "b", 11, "solo/one", None, None),
    (5, "PushEvent", None, 2, "b", 10, "acme/old", 200, "beta"),
    (6, None, None, None, None, None, None, None, None),
]


def test_rename_history_lists_every_name_of_renamed_repos(spark):
    df = spark.createDataFrame(ROWS, SILVER_SCHEMA)
    got = sorted(tuple(r) for r in repo_rename_history(df).collect())
    assert got == [
        (10, "acme/new", 2, T2, T3, 2),
        (10, "acme/old", 2, T1, T1, 2),
    ]


def test_org_leaderboard_ranks_by_events_then_id(spark):
    df = spark.createDataFrame(ROWS, SILVER_SCHEMA)
    got = [tuple(r) for r in org_leaderboard(df).orderBy("rank").collect()]
    assert got == [(1, 100, "Acme", 3, 75.0), (2, 200, "beta", 1, 25.0)]
