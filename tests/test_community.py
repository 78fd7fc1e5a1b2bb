"""Accounts that star in lockstep, against a comparison of all pairs; the events are made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from forgepulse.plans import community
from forgepulse.schemas import SILVER_SCHEMA

DAY = 86_400


def suspicious(given, hours, repos):
    """Suspicious stars per repository, from every pair of stars."""
    close = [(r, a, b) for (r, a), s in given.items() for (q, b), t in given.items() if r == q and a != b and abs(s - t) <= hours * 3600]
    often = Counter((a, b) for _, a, b in close)
    return Counter(r for r, _ in {(r, a) for r, a, b in close if often[a, b] >= repos})


@pytest.mark.parametrize("few, hours, repos", [(200, 24, 2), (6, 12, 2), (6, 24, 3)])
def test_lockstep_matches_all_pairs(spark, monkeypatch, few, hours, repos):
    monkeypatch.setattr(community, "FEW_STARS", few)
    rng = random.Random(5)
    given = {(rng.randrange(12), rng.randrange(25)): rng.choice([rng.randrange(-6 * DAY, 6 * DAY), rng.randrange(-6, 6) * DAY]) for _ in range(170)}
    rows = [(i, "WatchEvent", datetime(1970, 1, 1) + timedelta(seconds=at), a, "x", r, f"r{r}", None, None) for i, ((r, a), at) in enumerate(given.items())]
    got = community.lockstep_stars(spark.createDataFrame(rows + rows[:20], SILVER_SCHEMA), hours, repos).collect()
    expected = suspicious(given, hours, repos)
    assert {r.repo_id: (r.stars, r.suspicious_stars) for r in got} == {r: (n, expected[r]) for r, n in Counter(r for r, _ in given).items()}
    assert sum(expected.values()) > 0


def test_lockstep_of_no_events(spark):
    assert community.lockstep_stars(spark.createDataFrame([], SILVER_SCHEMA)).collect() == []
