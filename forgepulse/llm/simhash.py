"""Near duplicates by SimHash, found by hashing the balls around fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from forgepulse.llm.common import materialize
from forgepulse.operators.components import connected_components
from forgepulse.sources.tables import read_table

BITS = 64


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash over runs of ``shingle`` words, A-Z in lower case, as a signed 64-bit number.

    A bit is set if more than half of the runs' hashes have it.  A text of
    fewer words is one run; one of no words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts.tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = b"".join([xxh64_digest(line[start:end], 42) for start, end in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of every whole text; null counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(text, shingle) for text in batch], dtype="int64")

    return hashed(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _ball(center: Column, positions: list[int], radius: int) -> Column:
    """All variants of a number with up to ``radius`` of these bits flipped."""
    flips = [_signed(sum(1 << p for p in c)) for n in range(radius + 1) for c in combinations(positions, n)]
    constant = F.split(F.lit(",".join(map(str, flips))), ",").cast("array<long>")  # one expression, however many numbers
    return F.transform(constant, lambda flip: center.bitwiseXOR(flip))


def _beside(variants: DataFrame) -> DataFrame:
    """Rows of (variant, fp) with the neighbours of ``fp`` among those that share the variant, in order."""
    same = Window.partitionBy("variant").orderBy("fp")
    return variants.withColumns({"before": F.lag("fp").over(same), "after": F.lead("fp").over(same)})


def near_candidates(prints: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints that may have another within ``distance`` bits.

    With the bits in three blocks, two such fingerprints differ by at most two
    thirds of the distance in some two blocks.  Balls of half that radius
    around the two blocks alone are small, and a fingerprint that meets no
    other there has no neighbour: it needs no full ball.
    """
    radius = (2 * distance // 3 + 1) // 2
    edges, keys = [0, BITS // 3, 2 * BITS // 3, BITS], []
    for low, high in zip(edges, edges[1:]):
        kept = [p for p in range(BITS) if not low <= p < high]
        mask, block = F.lit(_signed(sum(1 << p for p in kept))), F.lit(1 << low)  # names the block left out
        keys.append(_ball(F.col("fp").bitwiseAND(mask).bitwiseXOR(block), kept, radius))
    variants = prints.select("fp", F.explode(F.concat(*keys)).alias("variant"))
    return _beside(variants).where("before <> fp OR after <> fp").select("fp").distinct()


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that join all fingerprints within ``distance`` bits, directly or through others.

    Every fingerprint emits all variants within half the distance.  Two within
    the distance share one, and all that share one are within the distance of
    each other, so it is enough to link each to the smallest: no group is
    paired out, and none is larger than one ball.
    """
    variants = prints.select("fp", F.explode(_ball(F.col("fp"), list(range(BITS)), distance // 2)).alias("variant"))
    smallest = F.first("fp").over(Window.partitionBy("variant").orderBy("fp"))
    pairs = variants.select(smallest.alias("src"), F.col("fp").alias("dst")).where("src <> dst").distinct()
    return pairs.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))).between(1, distance))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ by at most ``distance`` bits, an even number.

    Returns (doc_id, fingerprint, component_id) for every row: the fingerprint
    in 16 hexadecimal digits, and the smallest doc_id that links lead to, its
    own included.  Equal fingerprints are one node, so copies cost nothing.
    Null and empty texts share fingerprint 0 and link like any other; repeated
    rows each come back; an empty table gives no rows.
    """
    if distance % 2:
        raise ValueError("distance must be even, so that two halves make it up")
    rows = materialize(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")), "simhash")
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    candidates = materialize(near_candidates(nodes.select("fp"), distance), "simhash-candidates")
    groups = connected_components(near_links(candidates, distance)).withColumnRenamed("node", "fp")
    linked = nodes.join(groups, "fp")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = linked.join(smallest, "component").select("fp", "smallest")
    roots = nodes.join(moved, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(roots, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: runs of four words, at most four bits apart."""
    return near_duplicates(read_table(spark, folder, "documents"))
