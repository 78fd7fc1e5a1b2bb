"""Graph analytics on the bipartite graph of who acted where (actors and repositories).

Both algorithms iterate keyed joins and aggregations over the distinct
(actor, repository) edges and never materialise repository pairs, so a hot
actor touching many repositories costs one edge per repository, not one
pair per two repositories.  Each round is checkpointed to the shared
``spark.checkpoint.dir`` to cut lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.components import connected_components


def actor_repo_edges(events: DataFrame) -> DataFrame:
    """Distinct (actor_id, repo_id) pairs with both ids present."""
    return (
        events.where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
        .select("actor_id", "repo_id")
        .distinct()
    )


def repo_components(events: DataFrame) -> DataFrame:
    """Connected components of repositories linked by shared actors.

    Each actor links its repositories to the smallest of them, which joins the
    same repositories as all pairs would.  Repositories without any actor are
    components of their own.
    """
    edges = actor_repo_edges(events)
    lowest = edges.groupBy("actor_id").agg(F.min("repo_id").alias("lowest"))
    groups = connected_components(edges.join(lowest, "actor_id").select("repo_id", "lowest"), "repo_id", "lowest")
    nodes = events.where(F.col("repo_id").isNotNull()).select("repo_id").distinct()
    assigned = nodes.join(groups, F.col("repo_id") == F.col("node"), "left").select(
        "repo_id", F.coalesce("component", "repo_id").alias("component_id")
    )
    sizes = assigned.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component_id").select("repo_id", "component_id", "component_size")


def actor_repo_pagerank(
    events: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    steps_per_check: int = 3,
    max_steps: int = 1000,
) -> DataFrame:
    """PageRank of actors and repositories on the undirected, unweighted bipartite graph.

    score(v) = (1 - d) / N + d * sum over neighbours u of score(u) / degree(u).
    Every node has an edge, so there are no dangling nodes and the scores
    sum to 1.

    Because the graph is bipartite, the repository scores are a function of
    the actor scores, and the actor scores are the fixed point of one sweep
    f(x) = c + T x (actors -> repositories -> actors).  T = d^2 times a
    product of two transition matrices, so its eigenvalues lie in
    [0, d^2]; Chebyshev acceleration for that interval converges at about
    0.31 per sweep for d = 0.85, against 0.72 for plain sweeps.  Each
    half-sweep is one join of the degree-weighted edges with the scores and
    one keyed sum (partial sums absorb a hot actor).  Every
    ``steps_per_check`` steps the scores are checkpointed to the shared
    checkpoint folder and the L1 change of the last step is measured; it
    stops below ``tolerance``.
    """
    edges = actor_repo_edges(events)
    actor_deg = edges.groupBy("actor_id").agg(F.count(F.lit(1)).alias("actor_deg"))
    repo_deg = edges.groupBy("repo_id").agg(F.count(F.lit(1)).alias("repo_deg"))
    weighted = (
        edges.join(actor_deg, "actor_id")
        .join(repo_deg, "repo_id")
        .select("actor_id", "repo_id", (1.0 / F.col("actor_deg")).alias("wa"), (1.0 / F.col("repo_deg")).alias("wr"))
        .checkpoint()
    )
    n = actor_deg.count() + repo_deg.count()
    n_edges = weighted.count()
    base = (1.0 - damping) / max(n, 1)  # no nodes, no rows

    def half_sweep(src: DataFrame, src_key: str, weight: str, dst_key: str) -> DataFrame:
        flow = weighted.join(src, src_key).groupBy(dst_key).agg(
            F.sum(F.col("score") * F.col(weight)).alias("incoming")
        )
        return flow.select(dst_key, (F.lit(base) + F.lit(damping) * F.col("incoming")).alias("score"))

    def sweep(actors: DataFrame) -> DataFrame:
        return half_sweep(half_sweep(actors, "actor_id", "wa", "repo_id"), "repo_id", "wr", "actor_id")

    # Start between the uniform and the degree-proportional distribution.
    start = F.lit(base) + F.lit(damping) * F.col("actor_deg") / F.lit(2.0 * max(n_edges, 1))
    current = actor_deg.select("actor_id", start.alias("score")).checkpoint()

    rho = damping * damping
    gamma = 2.0 / (2.0 - rho)
    sigma = rho / (2.0 - rho)
    # First step: extrapolated sweep y1 = gamma f(y0) + (1 - gamma) y0.
    before = current
    current = (
        sweep(current)
        .withColumnRenamed("score", "f")
        .join(before, "actor_id")
        .select("actor_id", (F.lit(gamma) * F.col("f") + F.lit(1.0 - gamma) * F.col("score")).alias("score"))
        .checkpoint()
    )
    omega = 1.0
    steps = 1
    while True:
        omega = 1.0 / (1.0 - sigma * sigma / 2.0) if steps == 1 else 1.0 / (1.0 - sigma * sigma * omega / 4.0)
        new = (
            F.lit(omega) * (F.lit(gamma) * F.col("f") + F.lit(1.0 - gamma) * F.col("y") - F.col("y_prev"))
            + F.col("y_prev")
        )
        step = (
            sweep(current)
            .withColumnRenamed("score", "f")
            .join(current.withColumnRenamed("score", "y"), "actor_id")
            .join(before.withColumnRenamed("score", "y_prev"), "actor_id")
            .select("actor_id", new.alias("score"), F.abs(new - F.col("y")).alias("change"))
            .checkpoint()
        )
        before, current = current, step.select("actor_id", "score")
        steps += 1
        if steps % steps_per_check == 0:
            if (step.agg(F.sum("change")).first()[0] or 0.0) < tolerance:
                break
        if steps >= max_steps:
            raise RuntimeError("pagerank did not converge")
    actors = current
    repos = half_sweep(actors, "actor_id", "wa", "repo_id")
    return actors.select(
        F.lit("actor").alias("node_kind"), F.col("actor_id").alias("node_id"), "score"
    ).unionByName(repos.select(F.lit("repo").alias("node_kind"), F.col("repo_id").alias("node_id"), "score"))
