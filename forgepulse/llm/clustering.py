"""Cluster vectors around centroids with an exact search that skips most distances.

Centroids are sorted by the mean of their components.  A vector looks outward
from its own mean; the means and the deviations of two vectors bound their
distance from below, so most centroids are rejected without computing it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.common import materialize
from forgepulse.sources.tables import read_table

#: Scaled components stay below this, so that squared distances fit 64 bits.
LARGEST = 2**27

#: Share by which bounds are lowered, far above the rounding of their double arithmetic.
SLACK = 1e-9


def _spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and deviation (root of the summed squares around the mean) of each row."""
    totals = vectors.sum(axis=1)
    around = vectors - totals[:, None] / vectors.shape[1]
    return totals.astype(np.float64), np.sqrt((around * around).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest row of ``centroids`` for each vector, ties to the smaller, and the squared distance.

    Both are two-dimensional arrays of 64-bit integers below ``LARGEST``.
    """
    size = vectors.shape[1]
    totals, deviations = _spread(centroids)
    order = np.argsort(totals, kind="stable")
    totals, deviations = totals[order], deviations[order]
    own_totals, own_deviations = _spread(vectors)
    after = np.searchsorted(totals, own_totals)
    before = after - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    label = np.full(len(vectors), len(centroids))
    rows = np.arange(len(vectors))
    padded = np.concatenate([totals, [np.inf, -np.inf]])  # what index -1 and one past the end give
    while len(rows):
        down, up = own_totals[rows] - padded[before[rows]], padded[after[rows]] - own_totals[rows]
        lower = down <= up
        gap, at = np.where(lower, down, up), np.where(lower, before[rows], after[rows])
        before[rows] -= lower
        after[rows] += ~lower
        allowed = best[rows] * (1 + SLACK)
        near = gap * gap / size <= allowed  # everything farther out has a larger gap: the others are done
        rows, at, gap, allowed = rows[near], at[near], gap[near], allowed[near]
        apart = np.abs(own_deviations[rows] - deviations[at]) - SLACK * (own_deviations[rows] + deviations[at])
        close = gap * gap / size + np.maximum(apart, 0) ** 2 <= allowed
        look, number = rows[close], order[at[close]]
        difference = vectors[look] - centroids[number]
        distance = np.einsum("ij,ij->i", difference, difference)
        better = (distance < best[look]) | ((distance == best[look]) & (number < label[look]))
        best[look[better]], label[look[better]] = distance[better], number[better]
    return label, best


def scaled_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """(vec_id, vector): components as floor(scale * x), of the vectors that can be clustered.

    Left out are vectors of another length and those with a component that is
    null, not finite or too large for exact 64-bit distances.
    """
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return table.where((F.size(vector) == size) & good).select(F.col(key).cast("long").alias("vec_id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``; only these rows reach the driver."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    drawn = vectors.select(F.sha2(text, 256).alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    return np.array([row.vector for row in sorted(drawn)], np.int64)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Rows and exact component sums of each non-empty cluster: one row per component, whatever the input.

    Tasks add up their rows first and send one row per cluster.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for batch in batches:
            rows = _matrix(batch, centroids.shape[1])
            label, _ = nearest(rows, centroids)
            for number in np.unique(label):
                mine = rows[label == number]
                count[number] += len(mine)
                total[number] += mine.sum(axis=0).astype(object)
        used = np.flatnonzero(count)
        texts = [[str(value) for value in total[number]] for number in used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(count[used], pa.int64()), pa.array(texts, pa.list_(pa.string()))], ["cluster", "n", "sums"]
        )

    partial = vectors.select("vector").mapInArrow(add, "cluster int, n long, sums array<string>")
    each = partial.select("cluster", "n", F.posexplode("sums").alias("place", "value"))
    totals = each.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in totals.orderBy("cluster", "place").collect():
        found.setdefault(row.cluster, (row.n, []))[1].append(int(row.total))
    return found


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_matrix(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(label, "vec_id long, cluster int, distance long")


def cluster_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Lloyd's rounds on vectors of whole numbers, so that every run gives the same clusters.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256) for each vector that :func:`scaled_vectors` keeps.
    ``distance`` is squared; a centroid becomes the floor of its vectors' mean,
    and an empty one stays.  Fewer vectors than ``clusters`` give as many
    centroids as there are vectors.  Equal vectors get equal clusters; repeated
    rows count each; a null key sorts by the hash of an empty one; a table
    without usable vectors gives no rows.
    """
    vectors = scaled_vectors(table, key, vector, size, scale)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return table.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    for _ in range(rounds):
        for number, (count, sums) in cluster_sums(vectors, centroids).items():
            centroids[number] = [total // count for total in sums]
    labelled = materialize(assign(vectors, centroids), "clusters")
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    per_cluster = labelled.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = per_cluster.agg(F.sum("cluster_inertia")).scalar()
    digest: Column = F.get(F.array(*map(F.lit, digests)), F.col("cluster"))
    facts = per_cluster.select("cluster", "cluster_inertia", total.alias("inertia"), digest.alias("centroid_sha256"))
    return labelled.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
