"""Withdraw archives that turned out to be bad after they were loaded.

A withdrawal changes only the loads that its events came with.  They are
written again beside the old ones and take their place with one commit record,
so a stop before it leaves the stored events as they were, and a rerun ends
the same.  From then on loads skip records of withdrawn archives, and the next
gold refresh takes their events out of its counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.plans.store import EventStore
from forgepulse.schemas import COPY_ORDER, SILVER_COLUMNS, SILVER_SCHEMA

_EVENT = T.StructType([T.StructField("batch_id", T.LongType()), *[SILVER_SCHEMA[c] for c in COPY_ORDER]])

#: One row per changed event: its load and columns before and after, NULL after where it is gone.
CHANGES = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("old", _EVENT), T.StructField("new", _EVENT)])


def _changes(store: EventStore, day: str) -> DataFrame:
    """Loaded events that change when the archives of ``day`` had never been there.

    The staged records of all loads tell which archive each copy came with.  Of
    the copies left, the first load's smallest one would have been appended.
    """
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("reason", T.StringType()), *SILVER_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    staged = store.spark.read.schema(schema).parquet(f"{store.root}/staging")
    staged = staged.where((F.col("batch_id") <= store.last_id("silver")) & F.col("reason").isNull() & ~store.is_withdrawn())
    of_day = F.coalesce(F.startswith("source_file", F.lit(f"{day}-")), F.lit(False))
    copy = F.struct("batch_id", *COPY_ORDER)
    loaded = store.loaded_events().select("event_id", copy.alias("old"))
    copies = staged.groupBy("event_id").agg(F.bool_or(of_day).alias("touched"), F.min(F.when(~of_day, copy)).alias("new")).where("touched")
    return loaded.join(copies, "event_id").where(~F.col("old").eqNullSafe(F.col("new"))).select("event_id", "old", "new")


def withdraw_day(store: EventStore, day: date) -> DataFrame:
    """Take the events that only archives of one UTC day brought out of the stored events.

    Returns the changed events as they were: ``removed``, or ``replaced`` where
    another archive's copy has other values.  Events that the base table holds
    never change.  Withdrawing a day again changes nothing and returns the same.
    """
    name = day.isoformat()
    version = store.withdrawn_days().get(name)
    if version is None:
        version = store.withdrawals() + 1
        if store.last_id("silver") > 0:
            store.write(_changes(store, name), "withdrawals", version, key="version")
        else:
            store.write(store.spark.createDataFrame([], CHANGES), "withdrawals", version, key="version")
        changes = store.read("withdrawals", version, CHANGES, key="version")
        loads = changes.select(F.explode(F.array("old.batch_id", "new.batch_id")).alias("batch_id")).where("batch_id IS NOT NULL").distinct()
        touched = sorted({r[0] for r in loads.collect()} | set(store.rewritten_loads()))
        store.write(store.spark.createDataFrame([(n,) for n in touched], "batch_id long").coalesce(1), "rewritten_loads", version, key="version")
        kept = store.loaded_events().where(F.col("batch_id").isin(touched)).join(changes.select("event_id"), "event_id", "left_anti")
        new = changes.where("new IS NOT NULL").select("event_id", "new.*")
        columns = [*SILVER_COLUMNS, "batch_id"]
        store.write(kept.select(*columns).unionByName(new.select(*columns)), "rewritten", version, key="version")
        store.commit(f"withdrawn_{name}", version)
    changes = store.read("withdrawals", version, CHANGES, key="version")
    values = [F.struct(*[F.col(side)[c] for c in COPY_ORDER]) for side in ("old", "new")]
    change = F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("change")
    differ = F.col("new").isNull() | ~values[0].eqNullSafe(values[1])
    return changes.where(differ).select("event_id", "old.*", change).select(*SILVER_COLUMNS, "change")


def withdrawn_events(store: EventStore, versions: Iterable[int], upto: int, side: str) -> DataFrame:
    """Events of loads up to ``upto`` that the given withdrawals took out (``old``) or put in their place (``new``)."""
    found = store.spark.createDataFrame([], SILVER_SCHEMA)
    for version in versions:
        changes = store.read("withdrawals", version, CHANGES, key="version").where(F.col(side)["batch_id"] <= upto)
        found = found.unionByName(changes.select("event_id", f"{side}.*").select(*SILVER_COLUMNS))
    return found
