"""Pack tokenized documents into fixed-length sequences by column generation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.common import materialize, running_total
from forgepulse.llm.tokens import load_encoding, token_ids, vocabulary_path
from forgepulse.sources.tables import read_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

#: A new pattern must be worth this much more than a sequence; the sequences exceed the least number by no greater share.
GAP = 1e-2

#: Ends every document.
END_ID = 1


def token_pieces(docs: DataFrame, length: int, vocabulary: str) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut each document into pieces of ``length`` ids and a rest."""
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def piece_sizes(length: int, coarse: int) -> list[int]:
    """Sizes up to ``length``: all up to 32, then every second up to 64, every fourth up to 128 and so on.

    Steps end at ``coarse`` ids.  They double, so that large sizes still add up to a whole sequence.
    """
    sizes, step = [1], 1
    while sizes[-1] < length:
        if sizes[-1] >= 32 * step and 2 * step <= coarse:
            step *= 2
        sizes.append(min(length, sizes[-1] + step))
    return sizes


def best_patterns(worth: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each size, the most valuable way to fill a sequence of ``sizes[-1]`` ids that holds it: a row of counts.

    Knapsack dynamic programming over the ids filled.
    """
    whole = int(sizes[-1])
    value, last, filled = np.zeros(whole + 1), [-1] * (whole + 1), list(range(whole + 1))
    fitting = np.searchsorted(sizes, np.arange(whole + 1), "right").tolist()
    for room in range(1, whole + 1):
        n = fitting[room]
        options = worth[:n] + value[room - sizes[:n]]
        k = int(options.argmax()) if n else -1
        if k >= 0 and options[k] > value[room - 1]:
            value[room], last[room] = options[k], k
        else:
            value[room], last[room], filled[room] = value[room - 1], last[room - 1], filled[room - 1]
    patterns = np.eye(len(sizes))
    for k, size in enumerate(sizes.tolist()):
        room = whole - size
        while last[room] >= 0:
            patterns[k, last[room]] += 1
            room = filled[room] - int(sizes[last[room]])
    return patterns


def cutting_stock(demand: list[int], sizes: list[int] | None = None) -> list[tuple[int, list[int]]]:
    """Sequences that hold exactly ``demand[k]`` items of ``sizes[k]``: (copies, items of each size).

    Sizes rise (1, 2, 3 and so on if not given), and the last is a whole
    sequence.  The linear program starts from patterns of one size each.  Its
    dual prices say what an item is worth, and the most valuable pattern enters
    until none is worth more than a sequence; patterns are priced again before
    new ones are sought.  Patterns are then used as often
    as the solution says, rounded down, and first-fit decreasing places the few
    items left over, at most a few for each pattern.
    """
    size = np.array(sizes or range(1, len(demand) + 1))
    units, whole = len(size), int(size[-1])
    asked = np.array(demand) > 0
    asked[-1] = True  # gives the patterns their length
    n = int(asked.sum())
    # uneven crumbs on top of the counts keep the pivots from going round in circles
    need = np.array(demand, float)[asked] + np.random.default_rng(0).uniform(1e-4, 1e-3, n)
    basis = np.diag((whole // size[asked]).astype(float))  # a column per pattern
    inverse = np.diag(1 / np.diag(basis))
    used, offered = inverse @ need, np.zeros((1, n))
    for _ in range(50 * n):
        prices = inverse.sum(axis=0)
        if (offered @ prices).max() <= 1 + GAP:
            offered = best_patterns(np.maximum(prices, 0), size[asked])
        value = offered @ prices
        if value.max() <= 1 + GAP:
            break
        pattern = offered[int(value.argmax())]
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.maximum(step, 1e-9), np.inf)
        out = int(np.argmin(ratios))
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        used = np.maximum(inverse @ need, 0)
    left, plan = np.array(demand, dtype=np.int64), []
    for column in np.argsort(-used):
        pattern = np.zeros(units, np.int64)
        pattern[asked] = basis[:, column]
        held = pattern > 0
        copies = min(int(used[column] + 1e-6), int((left[held] // pattern[held]).min()))
        if copies > 0:
            plan.append((copies, pattern.tolist()))
            left -= copies * pattern
    while left.any():
        room, pattern = whole, np.zeros(units, np.int64)
        for k in range(units - 1, -1, -1):
            n = min(int(left[k]), room // int(size[k]))
            pattern[k], room = n, room - n * int(size[k])
        held = pattern > 0
        copies = int((left[held] // pattern[held]).min())
        plan.append((copies, pattern.tolist()))
        left -= copies * pattern
    return plan


def pack_pieces(pieces: DataFrame, length: int, coarse: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``length`` ids.

    Lengths are rounded up to the next of :func:`piece_sizes`, so no piece
    wastes over one sixteenth of its length or ``coarse`` ids.  Only a count for
    each size reaches the driver, and the table of places sent back is bounded
    by the square of their number.  Pieces of one size are ranked across the
    cluster; a rank decides the pattern, its copy and the place there.
    """
    sizes = piece_sizes(length, coarse)
    smaller = F.filter(F.lit(sizes), lambda size: size < F.col("length"))
    sized = pieces.withColumn("size", F.size(smaller) + 1).withColumn("key", F.xxhash64(*pieces.columns))
    counts = dict(sized.groupBy("size").count().collect())
    places, first, taken = [], 0, [0] * len(sizes)
    for copies, pattern in cutting_stock([counts.get(k + 1, 0) for k in range(len(sizes))], sizes):
        for k, each in enumerate(pattern):
            if each:
                places.append((k + 1, taken[k], taken[k] + copies * each, each, first))
                taken[k] += copies * each
        first += copies
    table = pieces.sparkSession.createDataFrame(places, "of int, low long, high long, each long, first long")
    ranked = running_total(sized, ["size"], "key", F.lit(1), "rank")
    here = (F.col("size") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.join(F.broadcast(table), here)
        .withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, length: int = 2048, coarse: int = 16, vocabulary: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``length`` ids.

    Returns a row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id and offset (gapless from 0).
    A document is its ids and an end id; null text is empty, so it still has
    that end id.  Every id lies in exactly one piece.  Repeated rows are packed
    as often as they occur; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, length, vocabulary or vocabulary_path()), "token-pieces")
    return pack_pieces(pieces, length, coarse)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 ids, a row per piece."""
    return pack_documents(read_table(spark, folder, "documents"))
