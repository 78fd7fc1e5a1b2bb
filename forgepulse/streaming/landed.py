"""Stage archive objects as they land: each whole archive once, broken ones set aside.

Every micro-batch writes three outputs of its own (lines, broken objects, names
staged) and then a commit record.  The stream's checkpoint gives a restarted
batch the same objects, which overwrite what the stopped one left; a committed
batch is skipped.  Names staged by earlier commits are not staged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.plans.store import EventStore
from forgepulse.sources.landed import first_whole, inspect_objects, object_lines

OBJECTS = "object_id long, object_key string, file_name string, landed_at timestamp, content binary"
LINES = "source_file string, object_id long, payload string"
BROKEN = "object_id long, object_key string, source_file string, landed_at timestamp, size_bytes long, fault string"


def read_objects(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Archive objects that arrive as Parquet files in ``folder``."""
    reader = spark.readStream.schema(OBJECTS)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(folder)


def committed(store: EventStore, area: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of ``area`` from all committed batches, or those before one."""
    last = store.last_id("landed") if before is None else min(before - 1, store.last_id("landed"))
    if last < 1:
        return store.spark.createDataFrame([], schema)
    rows = store.spark.read.schema(f"{schema}, batch_id long").parquet(f"{store.root}/{area}")
    return rows.where(F.col("batch_id") <= last).drop("batch_id")


def stage_batch(store: EventStore, objects: DataFrame, epoch: int) -> None:
    """Stage one micro-batch as batch ``epoch + 1``, unless it is committed."""
    n = epoch + 1
    if n <= store.last_id("landed"):
        return
    store.write(inspect_objects(objects), "landed_inspected", n)
    inspected = store.read("landed_inspected", n)
    store.write(inspected.where("fault IS NOT NULL").drop("lines"), "landed_broken", n)
    known = committed(store, "landed_names", "source_file string, object_id long", before=n)
    new = first_whole(inspected).join(known, "source_file", "left_anti")
    store.write(new.select("source_file", "object_id"), "landed_names", n)
    store.write(object_lines(objects, store.read("landed_names", n)), "landed_lines", n)
    store.commit("landed", n)


def start_landed_ingest(store: EventStore, objects: DataFrame, checkpoint: str) -> StreamingQuery:
    """Stage every object present now and stop; run again on each arrival."""
    writer = objects.writeStream.foreachBatch(lambda batch, epoch: stage_batch(store, batch, epoch))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def staged_lines(store: EventStore) -> DataFrame:
    """The bronze records staged so far."""
    return committed(store, "landed_lines", LINES)


def broken_objects(store: EventStore) -> DataFrame:
    """The broken objects that landed so far, with what is wrong with them."""
    return committed(store, "landed_broken", BROKEN)
