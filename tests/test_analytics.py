"""Sketches, graph algorithms and learned jobs checked against exact or held-out answers."""

import os
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from forgepulse.plans import graph, learning, sketches
from forgepulse.schemas import SILVER_SCHEMA


def silver(spark, sf):
    return spark.read.parquet(os.path.join(sf, "silver_events.parquet"))


def events_from_edges(spark, edges, extra_repos=()):
    t = datetime(2024, 1, 1)
    rows = [(i, "PushEvent", t, a, f"u{a}", r, f"o/r{r}", None, None) for i, (a, r) in enumerate(edges)]
    rows += [(1000 + i, "PushEvent", t, None, None, r, f"o/r{r}", None, None) for i, r in enumerate(extra_repos)]
    # a repeated edge and an event without actor or repo
    rows += [(2000, "PushEvent", t, edges[0][0], "x", edges[0][1], "x", None, None)]
    rows += [(2001, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


EDGES = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 12), (4, 20), (5, 20), (5, 21), (6, 30), (7, 31), (7, 32),
         (8, 32), (8, 33), (9, 33), (9, 34)]


def brute_components(edges, repos):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in repos:
        find(("r", r))
    for a, r in edges:
        parent[find(("a", a))] = find(("r", r))
    groups = {}
    for r in repos:
        groups.setdefault(find(("r", r)), []).append(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g}


def test_repo_components_match_union_find(spark):
    df = events_from_edges(spark, EDGES, extra_repos=[99])
    got = {r.repo_id: (r.component_id, r.component_size) for r in graph.repo_components(df).collect()}
    repos = {r for _, r in EDGES} | {99}
    assert got == brute_components(EDGES, repos)


def brute_pagerank(edges, d=0.85):
    nodes = sorted({("actor", a) for a, _ in edges} | {("repo", r) for _, r in edges})
    index = {n: i for i, n in enumerate(nodes)}
    adj = np.zeros((len(nodes), len(nodes)))
    for a, r in set(edges):
        adj[index[("actor", a)], index[("repo", r)]] = adj[index[("repo", r)], index[("actor", a)]] = 1
    p = adj / adj.sum(axis=0)
    n = len(nodes)
    x = np.linalg.solve(np.eye(n) - d * p, np.full(n, (1 - d) / n))
    return {nodes[i]: x[i] for i in range(n)}


def test_pagerank_matches_exact_solution(spark):
    df = events_from_edges(spark, EDGES)
    got = {(r.node_kind, r.node_id): r.score for r in graph.actor_repo_pagerank(df).collect()}
    want = brute_pagerank(EDGES)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_approx_distinct_actors_within_five_percent(spark, sf001):
    s = silver(spark, sf001)
    got = {r.day: r.approx_actors for r in sketches.approx_distinct_actors_daily(s).collect()}
    exact = {
        r.day: r.n
        for r in s.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("actor_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_bounds(spark, sf001):
    s = silver(spark, sf001).where(F.col("repo_name").isNotNull())
    names = [r.repo_name for r in s.select("repo_name").collect()]
    counts, n = Counter(names), len(names)
    got = {r.repo_name: r.approx_events for r in sketches.approx_top_repos(s).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {k for k, c in counts.items() if c < 0.005 * n} & set(got)
    assert all(abs(v - counts[k]) <= 0.02 * counts[k] for k, v in got.items())


def test_heavy_hitters_with_few_counters_still_bound_the_error(spark, sf001):
    # Few counters force many Misra-Gries reductions per partition.
    s = silver(spark, sf001).where(F.col("repo_name").isNotNull())
    counts = Counter(r.repo_name for r in s.select("repo_name").collect())
    n = sum(counts.values())
    got = {r.repo_name: r.approx_events for r in sketches.heavy_hitters(s, "repo_name", 0.05, 0.0, 50).collect()}
    for k, v in got.items():
        assert counts[k] - n / 51 <= v <= counts[k]


def test_activity_quantiles_rank_within_one_percent(spark, sf001):
    s = silver(spark, sf001)
    per_actor = sorted(r.c for r in s.where("actor_id is not null").groupBy("actor_id").count()
                       .withColumnRenamed("count", "c").collect())
    n = len(per_actor)
    got = {r.q: r.events for r in sketches.approx_activity_quantiles(s).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        lo = sum(1 for c in per_actor if c < v)
        hi = sum(1 for c in per_actor if c <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_bot_classifier_beats_majority_on_held_out_actors(spark, sf001):
    s = silver(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "actor_labels.parquet"))
    features = learning.actor_features(s)
    model = learning.train_bot_classifier(features, labels)
    held = learning.labelled_actors(features, labels).where(learning.holdout_flag())
    share_bots = held.agg(F.avg("label")).first()[0]
    assert model.holdout_accuracy > max(share_bots, 1 - share_bots)
    scored = learning.score_actors(model, features)
    assert scored.count() == features.count()
    assert scored.where((F.col("bot_probability") < 0) | (F.col("bot_probability") > 1)).count() == 0


def test_forecast_beats_a_flat_mean_on_the_last_day(spark, sf001):
    series = learning.hourly_type_series(silver(spark, sf001))
    last = series.agg(F.max("hour_start")).first()[0]
    cut = last - timedelta(hours=24)
    train = series.where(F.col("hour_start") <= cut)
    actual = series.where(F.col("hour_start") > cut)
    forecast = learning.forecast_hourly_volume(train)
    joined = actual.join(forecast, ["event_type", "hour_start"])
    assert joined.count() == actual.count()
    flat = train.groupBy("event_type").agg(F.avg("events").alias("flat"))
    errors = joined.join(flat, "event_type").agg(
        F.avg(F.abs(F.col("events") - F.col("forecast"))).alias("seasonal"),
        F.avg(F.abs(F.col("events") - F.col("flat"))).alias("flat"),
    ).first()
    assert errors.seasonal < errors.flat
