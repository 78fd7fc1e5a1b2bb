"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns a table of
the same columns, whatever their names; the last returns packed pieces.  Null
texts count as empty, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.common import materialize, word_count
from forgepulse.llm.exact import exact_duplicates
from forgepulse.llm.mixing import mix_sources, take_words
from forgepulse.llm.packing import pack_documents
from forgepulse.llm.simhash import near_duplicates
from forgepulse.llm.toxicity import TOXIC, fit_on_labels, toxicity
from forgepulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are unlikely to be toxic; null and empty texts are scored like any other."""
    score = toxicity(F.col("text"), fit_on_labels(spark, folder))
    return docs.where(score < TOXIC)


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows whose doc_id is in ``kept``; a null id counts as one."""
    name = "kept_id" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    ids = kept.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text, and one of rows repeated whole."""
    return _with_ids(docs, exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return _with_ids(docs, near_duplicates(docs, shingle=4, distance=4).where("doc_id <=> component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source to its target weight; a document taken twice comes twice."""
    mixed = take_words(mix_sources(docs, word_count(F.col("text"))))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
