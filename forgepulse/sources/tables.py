"""Readers for the stored Parquet tables of one dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.schemas import SILVER_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the dataset folder; later projections prune the scanned columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records: one JSON event per row in ``payload``."""
    return read_table(spark, tables_dir, "raw_events").select(
        "raw_id", "sync_id", "extracted_at", "source_file", "payload"
    )


def read_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored typed events as earlier loads left them (repeats included)."""
    return read_table(spark, tables_dir, "silver_events").select(*SILVER_COLUMNS)


def read_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gold_marks").select(
        "table_name", "last_processed_timestamp", "last_update_time"
    )


# Tables of a dataset folder, for SQL users who query them by name.
DATASET_TABLES = [
    "raw_events",
    "silver_events",
    "actor_labels",
    "ingest_runs",
    "landed_files",
    "gold_marks",
    "gold_event_distribution",
    "gold_top_actors",
    "gold_top_repos",
    "gold_temporal_patterns",
]


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the dataset's tables as temporary views named after them.

    ``spark.sql("SELECT ... FROM silver_events")`` then plans exactly like the
    DataFrame jobs; nothing is read until a query runs.
    """
    registered = []
    for name in names or DATASET_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
