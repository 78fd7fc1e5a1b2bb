"""Hourly archives: which file each run fetches, what landed, and reading gzip JSON lines.

Archives are named by UTC hour, ``YYYY-MM-DD-H.json.gz`` (hour not padded),
and each run fetches the same hour one calendar month back (day clamped to
the month's end).  Gzip does not split, so each archive is read by one task,
which stages it only if it is whole.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.expressions import archive_name, month_back

#: Bytes decompressed, and bytes of lines handed on, at a time.
BLOCK = 1 << 20


def archive_manifest(runs: DataFrame, months_back: int = 1) -> DataFrame:
    """One row per run: the archive hour it fetches and that archive's file name."""
    hour = month_back(F.date_trunc("hour", "started_at"), months_back)
    return runs.select(
        "run_id", "started_at", hour.alias("archive_hour"), archive_name(hour).alias("file_name")
    )


def archive_coverage(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """For every archive some run asked for: runs naming it, landed objects and status.

    Objects are matched on the exact file name under any folder; landed
    objects no run names are not reported.
    """
    asked = manifest.groupBy("file_name").agg(F.count(F.lit(1)).alias("runs"))
    objects = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("objects"), F.max("size_bytes").alias("max_size_bytes")
    )
    joined = asked.join(objects, "file_name", "left")
    n = F.coalesce(F.col("objects"), F.lit(0)).cast("long")
    return joined.select(
        "file_name",
        "runs",
        n.alias("objects"),
        "max_size_bytes",
        F.when(n == 0, F.lit("missing")).otherwise(F.lit("landed")).alias("status"),
    )


def archive_gaps(manifest: DataFrame) -> DataFrame:
    """Archive hours between the first and last fetched hour that no run fetched."""
    span = manifest.agg(F.min("archive_hour").alias("lo"), F.max("archive_hour").alias("hi"))
    every = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("archive_hour")
    )
    fetched = manifest.select("archive_hour").distinct()
    return every.join(fetched, "archive_hour", "left_anti").select(
        "archive_hour", archive_name("archive_hour").alias("file_name")
    )


def _decompressed(content: bytes | pa.Buffer | None) -> Iterator[bytes]:
    """The text of complete gzip members in blocks; anything else, or nothing, is a ``zlib.error``."""
    if not content:
        raise zlib.error("no content")
    at = 0
    while at < len(content):
        member = zlib.decompressobj(31)
        while not member.eof:
            block = content[at : at + BLOCK]
            if not block:
                raise zlib.error("cut off")
            yield member.decompress(block, BLOCK)
            while member.unconsumed_tail and not member.eof:
                yield member.decompress(member.unconsumed_tail, BLOCK)
            at += len(block) - len(member.unused_data)


def count_lines(content: bytes | pa.Buffer | None) -> int | None:
    """Lines of a whole archive, None for a broken one; text after the last line feed is a line."""
    lines, last = 0, b"\n"
    try:
        for block in _decompressed(content):
            lines += block.count(b"\n")
            last = block[-1:] or last
    except zlib.error:
        return None
    return lines + (last != b"\n")


def _line_blocks(content: pa.Buffer) -> Iterator[list[str]]:
    with gzip.open(pa.BufferReader(content)) as lines:
        while block := lines.readlines(BLOCK):
            yield [line.removesuffix(b"\n").decode("utf-8", "replace") for line in block]


def archive_lines(files: DataFrame) -> DataFrame:
    """Lines of whole gzip archives: ``file_name``, ``line``; and one row with a NULL line per broken one.

    ``files`` has a file's ``path`` and ``content``, from a batch or a stream.
    An archive is first decompressed to its end.  One that is cut off, damaged,
    empty or no gzip gives no part of its lines.  Lines end at a line feed and
    are otherwise kept as they are.  Only the compressed bytes and a block of
    lines are held at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, value in zip(batch["path"].to_pylist(), batch["content"]):
                name, content = path.rsplit("/", 1)[-1], value.as_buffer()
                for block in _line_blocks(content) if count_lines(content) is not None else [[None]]:
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(block)), pa.array(block, pa.string())], ["file_name", "line"])

    return files.select("path", "content").mapInArrow(read, "file_name string, line string")


def list_archives(spark: SparkSession, folder: str, pattern: str = "*.json.gz") -> DataFrame:
    """Archive files in ``folder``: path, base name and size, without reading contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "length")
    )
    return listing.select(
        "path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), F.col("length").alias("size_bytes")
    )


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per line of the whole archives among ``paths``: ``file_name``, ``line``."""
    return _read_with_broken(spark, paths).where(F.col("line").isNotNull())


def _read_with_broken(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], "file_name string, line string")
    return archive_lines(spark.read.format("binaryFile").load(paths))


def stage_bronze(lines: DataFrame) -> DataFrame:
    """Archive lines as bronze records (``source_file``, ``payload``)."""
    return lines.select(F.col("file_name").alias("source_file"), F.col("line").alias("payload"))


def ingest_hourly_archives(
    spark: SparkSession, runs: DataFrame, folder: str, months_back: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Stage the archives the runs ask for as bronze records.

    Each run's archive name is derived from its start time; the folder is
    listed once (names and sizes only) and joined to the distinct wanted names,
    so an archive wanted by several runs is read once and runs whose archive
    is absent are skipped.  The list of files to read is bounded by the
    number of distinct archive hours, not by the data.  An archive is one task
    to read, so its lines are then spread over the cluster for parsing.

    Returns (bronze records, report of wanted archives with status ``'read'``,
    ``'unreadable'`` or ``'missing'``).  No part of an unreadable archive is staged.
    Spark's listing leaves out files of no bytes, so they count as missing.
    """
    wanted = archive_manifest(runs, months_back).groupBy("file_name").agg(F.count(F.lit(1)).alias("runs"))
    found = wanted.join(list_archives(spark, folder), "file_name", "left")
    paths = [r["path"] for r in found.where(F.col("path").isNotNull()).select("path").collect()]
    lines = _read_with_broken(spark, paths)
    broken = lines.where(F.col("line").isNull()).select("file_name", F.lit(True).alias("broken"))
    status = F.when(F.col("path").isNull(), "missing").when(F.col("broken"), "unreadable").otherwise("read")
    report = found.join(broken, "file_name", "left").select("file_name", "runs", "size_bytes", status.alias("status"))
    return stage_bronze(lines.where(F.col("line").isNotNull()).hint("rebalance")), report
