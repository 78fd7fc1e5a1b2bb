"""Remove long strings that occur more than once in a corpus, by distributed prefix doubling.

A suffix array of all bytes would rank every position.  Here only positions that
any repeat must contain are ranked, first by a short prefix, then by longer ones
up to the threshold.  A position whose rank is unique drops out, so what is left
to rank shrinks to the borders of repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forgepulse.llm.common import materialize
from forgepulse.sources.tables import read_table

#: Starts ranked together in each round; the last round ranks single starts.
STEPS = (32, 1)

ROWS = "text_key long, size long, low long, high long, anchor long, inner long, outer long"
SCHEMA = pa.schema([(part.split()[0], pa.int64()) for part in ROWS.split(", ")])

_RANDOM = np.random.default_rng(7)
_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def anchors(text: bytes, length: int, prefix: int) -> list[tuple[int, int, int]]:
    """(low, high, anchor): the starts of ``length``-byte strings, by the position that stands for them.

    A string's anchor is the position in it whose ``prefix`` bytes have the
    least hash, the first of equals.  Equal strings have their anchor at the
    same place, whatever surrounds them.
    """
    n = len(text)
    if n < length:
        return []
    power = np.full(n + 1, _BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    inverse = np.full(n - prefix + 1, pow(_BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[np.frombuffer(text, np.uint8)] * power[:n], out=sums[1:])
    hashes = (sums[prefix:] - sums[:-prefix]) * inverse
    # the hash's upper half decides, then the position
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - prefix + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    last = np.concatenate([first[1:] - 1, [len(chosen) - 1]])
    return list(zip(first.tolist(), last.tolist(), chosen[first].tolist()))


def _hash(part: bytes, seed: int) -> int:
    return xxh3_64_intdigest(part, seed) - 2**63


def _batch(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(SCHEMA)).T
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], schema=SCHEMA)


def rank_anchors(texts: DataFrame, length: int, prefix: int) -> DataFrame:
    """Rank every anchor by its prefix (``inner``) and by all strings it stands for together (``outer``)."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch["text_key"].to_pylist(), batch["text"].cast(pa.binary())):
                text = value.as_py()
                yield _batch(
                    [
                        (key, len(text), low, high, at, _hash(text[at : at + prefix], 0), _hash(text[low : high + length], 1))
                        for low, high, at in anchors(text, length, prefix)
                    ]
                )

    return texts.select("text_key", "text").mapInArrow(rank, ROWS)


def rank_starts(suspects: DataFrame, open_rows: DataFrame, length: int, step: int) -> DataFrame:
    """Rank the starts of open rows in blocks of ``step``, counted from their anchor.

    ``inner`` is what all strings of a block share and grows towards the whole
    length as blocks shrink; ``outer`` is all of them together.
    """
    spans = open_rows.groupBy("text_key", "size").agg(F.collect_set(F.struct("low", "high", "anchor")).alias("spans"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value, spans in zip(batch["text_key"].to_pylist(), batch["text"].cast(pa.binary()), batch["spans"]):
                text, rows = value.as_py(), []
                for span in spans.as_py():
                    low, high, at = span["low"], span["high"], span["anchor"]
                    for block in range((at - high) // step, (at - low) // step + 1):
                        end = at - block * step
                        start = end - step + 1
                        first, last = max(start, low), min(end, high)
                        inner, outer = text[end : start + length], text[first : last + length]
                        rows.append((key, len(text), first, last, at, _hash(inner, 0), _hash(outer, 1)))
                yield _batch(rows)

    return suspects.join(spans, ["text_key", "size"]).select("text_key", "text", "spans").mapInArrow(rank, ROWS)


def repeated_rows(rows: DataFrame, keys: list[str], spread: list[str]) -> DataFrame:
    """The rows whose ``keys`` occur more than once.

    ``spread`` deals the rows of a key into 64 slices.  The count notes which
    slices a key has, and only those are joined back, so a key that many rows
    share is spread over tasks and a rare one costs no copies.
    """
    sliced = rows.withColumn("slice", F.xxhash64(*spread).bitwiseAND(F.lit(63)).cast("int"))
    has = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slice")))
    counted = sliced.groupBy(*keys).agg(F.count("*").alias("n"), has.alias("slices")).where("n > 1")
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("slices", i) == 1)
    return sliced.join(counted.select(*keys, F.explode(held).alias("slice")), [*keys, "slice"]).drop("slice")


def split_ranked(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows all of whose strings repeat, and those still open.

    A unique ``inner`` has no repeat and drops out.  An ``outer`` that occurs
    twice is a repeat as a whole.  Where one ``inner`` has several ``outer``,
    one row of each goes on to the next round: it stands for its equals.
    """
    place = ["text_key", "size", "low", "high", "anchor"]
    rows = materialize(repeated_rows(ranked, ["inner"], place), "repeat-ranks")
    kinds = rows.groupBy("inner", "outer").agg(F.min(F.struct(*place)).alias("one"))
    repeated = repeated_rows(rows, ["inner", "outer"], place).select("text_key", "size", "low", "high")
    return repeated, repeated_rows(kinds, ["inner"], ["outer"]).select("one.*")


def remove_repeats(docs: DataFrame, length: int = 400, prefix: int = 100) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string that also starts elsewhere.

    ``docs`` has doc_id and text; strings are judged on the texts as given,
    copies in the same text and overlapping ones included, and never cross two
    texts.  Returns doc_id, n_bytes, n_removed, n_spans (runs removed),
    kept_sha256 and ``kept``: the remaining bytes, or null where nothing was
    removed.  Null texts count as empty.  Rows with equal texts get equal
    results; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"text_key": F.xxhash64("text"), "size": F.octet_length("text").cast("long")}
    )
    long_texts = texts.where(F.col("size") >= length)
    repeated, still_open = split_ranked(materialize(rank_anchors(long_texts, length, prefix), "repeat-anchors"))
    found = [materialize(repeated, "repeats")]
    still_open = materialize(still_open, "repeats-open")
    touched = found[0].select("text_key", "size").union(still_open.select("text_key", "size")).distinct()
    one_each = long_texts.groupBy("text_key", "size").agg(F.first("text").alias("text"))
    suspects = materialize(one_each.join(touched, ["text_key", "size"]), "repeat-texts")
    for step in STEPS:
        repeated, still_open = split_ranked(materialize(rank_starts(suspects, still_open, length, step), "repeat-anchors"))
        found.append(repeated)
    spans = reduce(DataFrame.union, found).groupBy("text_key", "size").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    cut = suspects.join(spans, ["text_key", "size"]).select("text_key", "size", "text", "spans")
    changed = cut.mapInArrow(_cutter(length), "text_key long, size long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    own = texts.select("doc_id", "text_key", "size", F.sha2("text", 256).alias("own_sha256"))
    return own.join(changed, ["text_key", "size"], "left").select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "own_sha256").alias("kept_sha256"),
        "kept",
    )


def _cutter(length: int):
    names = [("text_key", pa.int64()), ("size", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    schema = pa.schema([*names, ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, spans in zip(batch["text_key"].to_pylist(), batch["text"].cast(pa.binary()), batch["spans"]):
                text, kept, end, runs = value.as_py(), [], 0, 0
                for low, high in sorted((s["low"], s["high"] + length) for s in spans.as_py()):
                    if low > end or not runs:
                        kept.append(text[end:low])
                        runs += 1
                    end = max(end, high)
                rest = b"".join([*kept, text[end:]])
                rows.append((key, len(text), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else [pa.array([], t) for t in schema.types], schema=schema)

    return cut


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
