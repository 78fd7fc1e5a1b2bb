"""Exact duplicates by recipes of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forgepulse.llm.common import materialize
from forgepulse.sources.tables import read_table

#: Bytes that decide whether a chunk ends, and the least and greatest chunk.
CONTEXT, LEAST, MOST = 8, 512, 65_536

#: One place in this many ends a chunk.
SPACING = 1024


def chunk_ends(text: bytes) -> list[int]:
    """Ends of content-defined chunks: places whose last eight bytes have a rare hash.

    They depend on the text near them alone, so a passage that two texts share
    is cut alike in both.  Always ends with the text's length.
    """
    found = []
    for shift in range(min(CONTEXT, max(0, len(text) - CONTEXT + 1))):
        words = np.frombuffer(text, "<u8", (len(text) - shift) // 8, shift)
        rare = (words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) < np.uint64(2**32 // SPACING)
        found.append(np.flatnonzero(rare) * 8 + shift + CONTEXT)
    ends, last = [], 0
    for end in np.sort(np.concatenate(found)).tolist() if found else []:
        if end - last >= LEAST:
            ends += range(last + MOST, end, MOST)
            ends.append(end)
            last = end
    ends += range(last + MOST, len(text), MOST)
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return ends


def cut_recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, chunks): each chunk of the lower-cased text as a short and a full hash."""
    chunk = pa.struct([("short", pa.int64()), ("digest", pa.binary())])
    schema = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("chunks", pa.list_(chunk))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, recipes = [], []
            for value in batch["text"].cast(pa.binary()):
                text, start, recipe = (value.as_py() or b"").lower(), 0, []
                whole.append(hashlib.sha256(text).hexdigest())
                for end in chunk_ends(text):
                    part = text[start:end]
                    recipe.append({"short": xxh3_64_intdigest(part) - 2**63, "digest": hashlib.sha256(part).digest()})
                    start = end
                recipes.append(recipe)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(whole, pa.string()), pa.array(recipes, schema.field("chunks").type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, text_sha256 string, chunks array<struct<short: long, digest: binary>>"
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z.

    Returns a row per input row: doc_id, keep_id (the group's largest doc_id,
    whose row stays), group_size, kept and text_sha256 of the lower-cased text.

    The text is read once and never shuffled.  A chunk's identifier is its
    short hash, verified by the full one: chunks that share a short hash but
    not the full one get different numbers.  Rows are equal when their ordered
    identifier lists are.  Null texts count as empty, null ids as smallest; of
    repeated rows one stays; an empty table gives no rows.
    """
    recipes = materialize(cut_recipes(docs).withColumn("row", F.monotonically_increasing_id()), "chunk-recipes")
    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    numbers = (
        chunks.select("short", "digest")
        .distinct()
        .withColumn("number", F.row_number().over(Window.partitionBy("short").orderBy("digest")))
    )
    ordered = F.array_sort(F.collect_list(F.struct("place", "short", "number")))
    identified = (
        chunks.join(numbers, ["short", "digest"])
        .groupBy("row")
        .agg(F.transform(ordered, lambda c: F.struct(c["short"], c["number"])).alias("recipe"))
    )
    rows = recipes.select("row", "doc_id", "text_sha256").join(identified, "row")
    best = F.max(F.struct("doc_id", "row"))
    groups = rows.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when equal texts are reduced to one."""
    return exact_duplicates(read_table(spark, folder, "documents"))
