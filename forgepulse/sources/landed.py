"""Archive objects as they landed: which are whole, what is wrong with the others, and their lines.

An object has object_id, object_key, file_name, landed_at and its bytes in
``content``.  Objects whose name is not that of an hourly archive are ignored.
Of several whole objects of one name, the first to land is the archive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.expressions import archive_hour_from_name, is_archive_name
from forgepulse.sources.archives import archive_lines, count_lines

_FIELDS = ["object_id", "object_key", "source_file", "landed_at", "size_bytes", "fault", "lines"]


def inspect_objects(objects: DataFrame) -> DataFrame:
    """One row per archive object with its size, its fault and the lines it holds.

    A whole object has no fault.  Others are ``empty``, ``not_gzip`` or, when cut
    off, damaged or followed by something else, ``corrupt``, and have no lines.
    Every object is decompressed once, block by block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [count_lines(content.as_py()) for content in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["about"], pa.array(lines, pa.int64())], ["about", "lines"])

    content = F.col("content")
    fault = F.when(F.octet_length(content) == 0, "empty").when(F.substring(content, 1, 2) != F.unhex(F.lit("1F8B")), "not_gzip").otherwise("corrupt")
    about = F.struct(
        "object_id", "object_key", F.col("file_name").alias("source_file"), "landed_at", F.octet_length(content).cast("long").alias("size_bytes"), fault.alias("fault")
    )
    named = objects.where(is_archive_name("file_name")).select(about.alias("about"), "content")
    counted = named.mapInArrow(count, f"about {named.schema['about'].dataType.simpleString()}, lines long")
    return counted.select("about.*", "lines").withColumn("fault", F.when(F.col("lines").isNull(), F.col("fault"))).select(*_FIELDS)


def first_whole(inspected: DataFrame) -> DataFrame:
    """(source_file, object_id, lines) of the object that stands for each archive: the first whole one to land."""
    first = F.min(F.struct("landed_at", "object_id", "lines")).alias("first")
    return inspected.where("fault IS NULL").groupBy("source_file").agg(first).select("source_file", "first.object_id", "first.lines")


def object_lines(objects: DataFrame, chosen: DataFrame) -> DataFrame:
    """(source_file, object_id, payload): the lines of the chosen objects, one object for a name."""
    wanted = objects.join(chosen.select("object_id"), "object_id", "left_semi")
    lines = archive_lines(wanted.select(F.col("file_name").alias("path"), "content")).where(F.col("line").isNotNull())
    named = lines.select(F.col("file_name").alias("source_file"), F.col("line").alias("payload"))
    return named.join(chosen.select("source_file", "object_id"), "source_file").select("source_file", "object_id", "payload")


def archive_completeness(inspected: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Lines of each landed archive beside the median of its hour of day.

    An archive without a whole object is ``broken``, one with less than
    ``min_share`` of the median ``short``, any other ``complete``.  The median is
    exact: an hour of day has one archive a day.
    """
    hour = archive_hour_from_name("source_file")
    names = inspected.select("source_file").distinct()
    archives = names.join(first_whole(inspected), "source_file", "left").withColumn("archive_hour", hour)
    usual = archives.where("object_id IS NOT NULL").groupBy(F.hour("archive_hour").alias("of_day")).agg(F.median("lines").alias("median_lines"))
    status = (
        F.when(F.col("object_id").isNull(), "broken").when(F.col("lines") < F.lit(min_share) * F.col("median_lines"), "short").otherwise("complete")
    )
    compared = archives.join(usual, F.hour("archive_hour") == F.col("of_day"), "left")
    return compared.select("source_file", "archive_hour", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "median_lines", status.alias("status"))


def broken_archives(inspected: DataFrame) -> DataFrame:
    """Every broken object with the whole object of the same name, if any; without one, the archive must be fetched again."""
    whole = first_whole(inspected).select("source_file", F.col("object_id").alias("whole_object_id"))
    return inspected.where("fault IS NOT NULL").join(whole, "source_file", "left").select(*_FIELDS[:6], "whole_object_id")
