"""Pick up hourly archives as they land and stage their lines as bronze records.

A file stream over the landing folder writes to a Parquet file sink.  The checkpoint records which
files each epoch read and the sink's commit log which output files are
final, so after any stop and restart every line is staged exactly once and
readers of the sink folder only see committed files.  A file rewritten under
the same name is not picked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.sources.archives import archive_lines, stage_bronze


def archive_line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly arrived ``*.json.gz`` archives as bronze records; broken archives are passed over."""
    columns = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(columns).option("pathGlobFilter", "*.json.gz")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return stage_bronze(archive_lines(reader.load(folder)).where(F.col("line").isNotNull()))


def start_archive_ingest(
    spark: SparkSession, folder: str, bronze_path: str, checkpoint: str
) -> StreamingQuery:
    """Stage every archive present now and stop (run again on each arrival)."""
    return (
        archive_line_stream(spark, folder)
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_staged_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze records committed by the archive stream (its sink log filters partial files)."""
    return spark.read.schema("source_file string, payload string").parquet(bronze_path)
