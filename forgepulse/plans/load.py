"""Bronze to silver load: parse once, quarantine rejects, de-duplicate, append new events."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.operators.events import id_ranges, new_events, smallest_copy
from forgepulse.functions.expressions import to_long_strict
from forgepulse.operators.parse import parse_events, with_json_fields, with_reject_reason
from forgepulse.plans.store import EventStore
from forgepulse.schemas import SILVER_COLUMNS, SILVER_SCHEMA

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("raw_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class LoadRun:
    """The steps of one load and, once run, what it appended."""

    store: EventStore
    batch_id: int
    steps: list[tuple[str, Callable[[], None]]] = field(default_factory=list)
    appended_rows: int | None = None

    def run(self, upto: int | None = None) -> "LoadRun":
        """Run the load; ``upto`` runs only the first steps, in order (a simulated stop).

        A full run stages the parsed rows, then writes the rejects and the
        batch as concurrent Spark jobs (both only read the staged rows), then
        commits.
        """
        if upto is not None:
            for _, step in self.steps[:upto]:
                step()
            return self
        steps = dict(self.steps)
        steps["stage"]()
        with ThreadPoolExecutor(max_workers=2) as pool:
            for future in [pool.submit(steps["rejects"]), pool.submit(steps["batch"])]:
                future.result()
        steps["commit"]()
        return self

    @property
    def appended(self) -> DataFrame:
        """The batch as written: re-read from storage, never recomputed."""
        return self.store.read("silver", self.batch_id, SILVER_SCHEMA)

    @property
    def rejects(self) -> DataFrame:
        return self.store.read("rejects", self.batch_id, REJECTS_SCHEMA)


def plan_load(store: EventStore, raw: DataFrame, payload_col: str = "payload") -> LoadRun:
    """Plan one load of raw records into the stored events table.

    1. Parse every non-NULL payload once and stage the typed rows; the
       payload text is kept only for rejected rows.
    2. Write rows with no usable event id to the rejects output.
    3. Keep the smallest copy per event id, drop ids already stored in the
       base table or an earlier committed load, and write the rest as this
       load's batch.  The stored ids are first restricted to a bounded set of
       id ranges covering the batch, which is exact and lets Parquet skip the
       files and row groups of ids the batch cannot match.
    4. Commit the batch with its row count.

    A replay (after a stop at any step, or of a finished load) reuses the
    batch id of the first uncommitted load, overwrites its folders, and
    compares only against earlier batches, so the table ends as after one run.
    Replaying a committed load appends nothing.
    """
    if not store.silver_exists():
        store.create_silver()
    n = store.next_id("silver")
    run = LoadRun(store, n)

    def stage() -> None:
        parsed = with_reject_reason(
            parse_events(raw.where(~store.is_withdrawn()), payload_col, keep=("raw_id", "source_file", payload_col), with_validity=True)
        )
        staged = parsed.select(
            "raw_id",
            "source_file",
            F.when(F.col("reason").isNotNull(), F.col(payload_col)).alias("payload"),
            "reason",
            *SILVER_COLUMNS,
        )
        store.write(staged, "staging", n)

    def staged() -> DataFrame:
        return store.read("staging", n)

    def write_rejects() -> None:
        rejects = staged().where(F.col("reason").isNotNull()).select(*REJECTS_SCHEMA.names)
        store.write(rejects, "rejects", n)

    def write_batch() -> None:
        candidates = smallest_copy(staged().where(F.col("reason").isNull()))
        ranges = id_ranges(staged().where(F.col("reason").isNull()))
        # One join for each part, so that stored events bucketed by id are not moved.
        fresh = reduce(lambda rows, part: new_events(rows, part, ranges=ranges), store.silver_parts(before=n), candidates)
        store.write(fresh.select(*SILVER_COLUMNS), "silver", n)

    def commit() -> None:
        # Counting the written batch reads only Parquet row counts, not data.
        run.appended_rows = store.read("silver", n, SILVER_SCHEMA).count()
        store.commit("silver", n, rows=run.appended_rows)

    run.steps = [
        ("stage", stage),
        ("rejects", write_rejects),
        ("batch", write_batch),
        ("commit", commit),
    ]
    return run


def load_silver(store: EventStore, raw: DataFrame, payload_col: str = "payload") -> LoadRun:
    """Plan and run one load to completion."""
    return plan_load(store, raw, payload_col).run()


def load_report(raw: DataFrame, stored: DataFrame | None, payload_col: str = "payload") -> DataFrame:
    """Row accounting of one load, computed without writing anything.

    One row: raw rows without payload, parsed rows, rejected rows (no usable
    id), rows beyond the first per id, ids already stored and ids a load
    would append.  Law: parsed = rejected + duplicate + stored + appended.
    The payload is parsed once; all counts come from one keyed aggregation
    per event id (NULL-payload and rejected rows fall in the NULL-id group)
    left-joined to the distinct stored ids.
    """
    fields = with_json_fields(raw.select(payload_col), payload_col)
    rows = fields.select(
        to_long_strict(F.col("_f.id")).alias("event_id"), F.col(payload_col).isNull().alias("_null")
    )
    per_id = rows.groupBy("event_id", "_null").agg(F.count(F.lit(1)).alias("copies"))
    if stored is not None:
        ids = stored.select("event_id").where(F.col("event_id").isNotNull()).distinct()
        per_id = per_id.join(ids.withColumn("_stored", F.lit(True)), "event_id", "left")
    else:
        per_id = per_id.withColumn("_stored", F.lit(None).cast("boolean"))
    has_id = F.col("event_id").isNotNull()
    parsed = ~F.col("_null")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long")

    return per_id.agg(
        total(F.col("_null")).alias("null_payloads"),
        total(parsed).alias("parsed_rows"),
        total(parsed & ~has_id).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(has_id, F.col("copies") - 1)), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(has_id & F.col("_stored").isNotNull()).alias("stored_rows"),
        F.count_if(has_id & F.col("_stored").isNull()).alias("appended_rows"),
    )
