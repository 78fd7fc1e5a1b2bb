"""Mix sources to target weights by cutting each at an exact token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.common import running_total, word_count
from forgepulse.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    The targets add up to ``share`` times all sizes.  Sources in code-point
    order, null last, take ``weights`` in turn; no target exceeds ``most``
    times its source's size, and what is cut there goes to the others by
    weight.  That is one common level per unit of weight: the highest of the
    levels found when the sources with the least room are filled first.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("total") - F.col("full")) / F.col("open")).over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How much of every row a mix takes: (document, size, source_size, target, taken).

    ``document`` holds the whole input row, so its columns never clash with
    the result's.  Rows get hash-random keys, are sorted by them within their
    source, and distributed prefix sums of ``size`` say where each row starts.
    A source is taken whole as often as its target allows; the last epoch ends
    at the exact budget, inside a row if need be.  The same rows give the same
    mix on every run.  Null or zero sizes take nothing; an empty table gives
    no rows; repeated rows count each.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *docs.columns).alias("key"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "name")
    placed = running_total(rows, ["source"], "key", F.col("size"), "before", ties=("size",))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "document",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"),
    )


def take_words(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The rows of a mix by words, one per copy taken, with the input's columns.

    A document that the budget cuts keeps its first words, joined by spaces.
    """
    whole, part = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    copies = mixed.where("taken > 0").withColumn(
        "words", F.explode(F.concat(F.array_repeat(F.col("size"), whole.cast("int")), F.filter(F.array(part), lambda n: n > 0)))
    )
    pieces = F.regexp_extract_all(F.col(f"document.{text}"), F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.when(F.col("words") == F.col("size"), F.col(f"document.{text}")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), " ")
    )
    return copies.select(F.col("document").withField(text, cut).alias("document")).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of one and a half times the corpus takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words")).select("document.doc_id", "size", "source_size", "target", "taken")
