"""Dashboards from checked events: a quarantine beside them, and one record that switches all tiles.

A refresh first splits the stored events, then writes the quarantine and the
dataset of every tile as a new snapshot, and its commit record last.  Readers
follow the latest record, so they see all tiles of one refresh or all of the
one before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.plans import dashboards, gold
from forgepulse.plans.store import EventStore
from forgepulse.schemas import COPY_ORDER, SILVER_COLUMNS

#: Columns that a complete event has; only its organisation may be missing.
REQUIRED = SILVER_COLUMNS[:7]

AREA = "validated_dashboards"


def check_events(events: DataFrame) -> DataFrame:
    """Add ``missing`` (the required columns that are NULL, joined by commas) and ``row``, a number of the row."""
    absent = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    missing = F.when(F.size(absent) > 0, F.array_join(absent, ","))
    return events.select(*SILVER_COLUMNS, missing.alias("missing"), F.monotonically_increasing_id().alias("row"))


def with_reason(checked: DataFrame) -> DataFrame:
    """Add ``reason``: incomplete, duplicate, or NULL for the rows that pass.

    Of complete rows with one event id the smallest copy passes, of exact
    repeats one row.  ``checked`` must be stored, so that row numbers stay.
    Only ids with several rows are joined back.
    """
    complete = checked.where("missing IS NULL")
    repeated = complete.groupBy("event_id").agg(F.min(F.struct(*COPY_ORDER, "row"))["row"].alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    joined = checked.join(repeated.select("event_id", "kept"), "event_id", "left")
    reason = F.when(F.col("missing").isNotNull(), "incomplete").when(F.col("kept") != F.col("row"), "duplicate")
    return joined.select(*SILVER_COLUMNS, reason.alias("reason"), "missing")


def tile_datasets(events: DataFrame) -> dict[str, DataFrame]:
    """The datasets behind the nine dashboard tiles."""
    summary = gold.summary_metrics(events)
    return {
        "headline_counts": dashboards.headline_counts(summary),
        "event_type_chart": dashboards.event_type_chart(gold.event_distribution(events)),
        "activity_heatmap": dashboards.activity_heatmap(gold.temporal_patterns(events)),
        "leaderboards": dashboards.leaderboards(gold.top_actors(events), gold.top_repos(events)),
        "bot_org_actor_share": dashboards.bot_org_actor_share(summary),
        "bot_org_event_share": dashboards.bot_org_event_share(summary),
    }


def plan_validated_refresh(store: EventStore, events: DataFrame) -> list[Callable[[], None]]:
    """The writes of one refresh, in order; the last one makes it visible.

    A refresh stopped after any of them is simply run again: it writes the same
    snapshot anew.
    """
    n = store.next_id(AREA)

    def put(df: DataFrame, name: str) -> None:
        store.write(df, f"{AREA}/{name}", n, key="snapshot")

    def part(name: str) -> DataFrame:
        return store.read(f"{AREA}/{name}", n, key="snapshot")

    def tile(name: str) -> Callable[[], None]:
        return lambda: put(tile_datasets(part("passing"))[name].coalesce(1), name)

    names = ["headline_counts", "event_type_chart", "activity_heatmap", "leaderboards", "bot_org_actor_share", "bot_org_event_share"]
    return [
        lambda: put(check_events(events), "checked"),
        lambda: put(with_reason(part("checked")), "judged"),
        lambda: put(part("judged").where("reason IS NOT NULL"), "quarantine"),
        lambda: put(part("judged").where("reason IS NULL").select(*SILVER_COLUMNS), "passing"),
        *map(tile, names),
        lambda: store.commit(AREA, n),
    ]


def current(store: EventStore, name: str) -> DataFrame:
    """A tile's dataset, the ``quarantine`` or the ``passing`` events of the latest finished refresh."""
    return store.read(f"{AREA}/{name}", store.commits(AREA)[-1].id, key="snapshot")
