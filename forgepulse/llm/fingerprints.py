"""Document fingerprints from closed syncmers, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.sources.tables import read_table

#: Hexadecimal digits of each anchor in a fingerprint.
DIGITS = 10

#: Ranges of document ids that the search for each next document runs in.
RANGES = 256


def word_hashes(text: Column) -> Column:
    """Hashes of the words between spaces and line breaks; null and empty texts have one empty word."""
    return F.transform(F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "), " "), lambda word: F.xxhash64(word))


def syncmers(hashes: Column) -> Column:
    """Hashes of the closed syncmers among runs of three words.

    A run counts when its smallest word hash stands at an edge.  That depends
    on the run alone, so equal passages give equal anchors wherever they
    stand.  A text of fewer than three words is one run.
    """
    second, third = F.get(hashes, F.lit(1)), F.get(hashes, F.lit(2))
    runs = F.transform(
        hashes,
        lambda first, i: F.when(
            F.get(hashes, i + 1) >= F.least(first, F.get(hashes, i + 2)),
            F.xxhash64(first, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        ),
    )
    # the last two words begin no run
    inner = F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
    found = F.array_compact(inner)
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(F.get(hashes, F.lit(0)), second, third)))


def fingerprint(anchors: Column) -> Column:
    """All anchors in text order as one string of fixed-width hexadecimal numbers."""
    low = (1 << 4 * DIGITS) - 1
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a.bitwiseAND(F.lit(low))), DIGITS, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct anchors of two fingerprints that both have, from 0 to 1."""
    parts = [F.regexp_extract_all(f, F.lit(f"(.{{{DIGITS}}})"), F.lit(1)) for f in (one, other)]
    return F.size(F.array_intersect(*parts)) / F.greatest(F.size(F.array_union(*parts)), F.lit(1))


def with_next(docs: DataFrame, key: str, columns: list[str], prepare: Callable[[DataFrame], DataFrame], ranges: int = RANGES) -> DataFrame:
    """Add ``next_<column>`` of the row with the next higher ``key`` to ``prepare(docs)``; the last row gets the first's.

    Quantiles cut the keys into ranges, each sorted by itself, so whole rows
    move once.  A range's last row takes the first row of the range behind it:
    these first rows, at most ``ranges`` of them, are read again and sent to
    every task.  Rows of equal keys follow in any order; rows without a key
    are followed by each other.
    """
    keys = docs.where(F.col(key).isNotNull())
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = sorted(set(keys.agg(F.percentile_approx(key, shares, F.lit(10_000))).first()[0] or []))
    part = F.when(F.col(key).isNotNull(), F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(key))) if cuts else F.lit(0))
    firsts = sorted(keys.groupBy(part.alias("part")).agg(F.min(key)).collect())
    starts = [first for _, first in firsts]
    behind = [next((first for p, first in firsts if p > r), starts[0] if starts else None) for r in range(len(cuts) + 1)]
    row = F.struct(*columns)
    heads = prepare(docs.where(F.col(key).isin(starts))).select(F.col(key).alias("__head"), row.alias("__first")).dropDuplicates(["__head"])
    order = Window.partitionBy("__part").orderBy(key)
    ordered = prepare(docs).withColumn("__part", part).withColumn("__next", F.lead(row).over(order))
    last = ordered.withColumn("__behind", F.when(F.col("__next").isNull(), F.get(F.array(*map(F.lit, behind)), F.col("__part"))))
    joined = last.join(F.broadcast(heads), F.col("__behind") == F.col("__head"), "left").withColumn("__next", F.coalesce("__next", "__first"))
    return joined.select("*", *[F.col("__next")[c].alias(f"next_{c}") for c in columns]).drop(
        "__part", "__next", "__behind", "__head", "__first"
    )


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` to every row as ``name``; equal texts get equal ones."""
    return (
        docs.withColumn("__hashes", word_hashes(F.col(text)))
        .withColumn("__anchors", syncmers(F.col("__hashes")))
        .withColumn(name, fingerprint(F.col("__anchors")))
        .drop("__hashes", "__anchors")
    )


def fingerprint_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How near every document's fingerprint stays to that of an edited copy.

    The copy's last half is replaced by as much of the next document's start.
    ``near_next`` compares with that next document itself.  Fingerprints are
    about as long as their texts, so they are made after the texts have moved.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", ["text"], lambda rows: rows)
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    prints = pairs.select("doc_id", length.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    for text in ("text", "next_text", "edited"):
        prints = fingerprint_documents(prints, text, f"{text}_print")
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("text_print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"),
        likeness(F.col("text_print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("text_print"), F.col("next_text_print")).alias("near_next"),
    )
