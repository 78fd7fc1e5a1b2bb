"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.session import new_work_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of one key are numbered in this many slices, so that a key with a third of all rows still spreads.
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts lineage and survives lost executors."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, keys: list[str], order: str, value: Column, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``keys``.

    ``order`` is a column of evenly spread 64-bit hashes.  Its top bits cut each
    key into 1,024 slices; sums per slice give every slice its start, so no
    task sees more than a slice of a key.  Null keys form a group.  Rows equal
    in ``order`` follow ``ties``; rows equal in all of these are
    interchangeable.
    """
    held = [f"__key{i}" for i in range(len(keys))]
    rows = df.withColumns(
        {h: F.xxhash64(F.col(k), F.col(k).isNull()) for h, k in zip(held, keys)}
        | {"__slice": F.shiftright(F.col(order), 64 - SLICE_BITS), "__value": value}
    )
    earlier = Window.partitionBy(*held).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*held, "__slice")
        .agg(F.sum("__value").alias("__sum"))
        .withColumn("__start", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)))
        .drop("__sum")
    )
    within = Window.partitionBy(*held, "__slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, [*held, "__slice"])
        .withColumn(name, F.col("__start") + F.coalesce(F.sum("__value").over(within), F.lit(0)))
        .drop(*held, "__slice", "__value", "__start")
    )
