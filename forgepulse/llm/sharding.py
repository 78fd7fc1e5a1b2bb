"""Uniform shuffle of a table into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.common import materialize, running_total
from forgepulse.sources.tables import read_table


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good rows among ``draws`` of ``good + bad``, for populations of any size.

    Inverts the distribution.  Neighbouring probabilities have a simple ratio,
    so they are summed up without factorials.  Those over 12 deviations (and
    50 rows) from the mean are too small to change a sum of doubles.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    reach = 50 + 12 * (mean * bad / (good + bad)) ** 0.5
    first, last = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(first, last, dtype=float)
    ratios = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.append(0, np.cumsum(ratios))
    sums = np.cumsum(np.exp(logs - logs.max()))
    return min(first + int(np.searchsorted(sums, rng.random() * sums[-1], "right")), last)


def communication_matrix(parts: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each part sends to each shard in a uniform random shuffle.

    Rows add up to the parts' sizes and columns to shard sizes that differ by
    one at most.  Each entry is hypergeometric given those drawn before it.
    """
    rng, total = np.random.default_rng(seed), sum(parts)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in parts:
        left, sent = sum(free), []
        for s in range(shards):
            left -= free[s]
            n = _hypergeometric(rng, free[s], left, rows)
            sent.append(n)
            free[s] -= n
            rows -= n
        matrix.append(sent)
    return matrix


def shuffle_to_shards(docs: DataFrame, shards: int, seed: int = 0, parts: int = 1024) -> DataFrame:
    """A uniform random shuffle into shards whose sizes differ by one row at most.

    Returns (document, shard, slot): the whole input row, its shard from 0 and
    its gapless place there.  Rows fall into ``parts`` by hash; only the parts'
    counts (that many numbers) reach the driver, which draws the matrix of
    exact part-to-shard counts.  Each part is put in random order and dealt out
    by its row of the matrix, and each shard is put in random order again.  The
    same rows give the same shards on every run, whatever the partitions.
    Nulls are values like any other; repeated rows each get a place; an empty
    table gives no rows.
    """
    columns = docs.columns
    rows = docs.select(
        F.struct("*").alias("document"),
        F.pmod(F.xxhash64(F.lit(f"part {seed}"), *columns), F.lit(parts)).cast("int").alias("part"),
        F.xxhash64(F.lit(f"deal {seed}"), *columns).alias("deal"),
        F.xxhash64(F.lit(f"place {seed}"), *columns).alias("place"),
    )
    counts = dict(rows.groupBy("part").count().collect())
    filled = sorted(counts)
    ends = np.cumsum(communication_matrix([counts[p] for p in filled], shards, seed), axis=1).tolist() if filled else []
    dealt = rows.sparkSession.createDataFrame(list(zip(filled, ends)), "to int, ends array<bigint>")
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("part").orderBy("deal")))
    shard = F.size(F.filter("ends", lambda end: end < F.col("n")))
    placed = numbered.join(F.broadcast(dealt), F.col("part") == F.col("to")).select("document", "place", shard.alias("shard"))
    return running_total(placed, ["shard"], "place", F.lit(1), "slot").select("document", "shard", "slot")


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's place in a uniform shuffle over sixteen shards."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_to_shards(materialize(docs, "shard-rows"), shards).select(
        "document.doc_id",
        "document.size",
        "document.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
