"""Gold refresh: summary table, four keyed counter tables and high-water marks.

Each refresh run ``r`` writes every gold table as snapshot ``r`` computed
from the last committed snapshot and the stored-event batches committed
since, writes the marks last and then commits the run.  A run stopped after
any write and rerun recomputes the same snapshot ``r`` from the same inputs,
so no counter is added twice and no new event is skipped.

Progress is tracked by load batch by default: every event a load appends is
counted once, whatever its event time.  ``progress="event_time"`` gives the
high-water-mark rule instead, where only events newer than a table's mark are
counted (late events never are).  ``retain=k`` keeps only the top ``k`` rows of
the leaderboard state, as a leaderboard that doubles as its own counter does;
an area keeps to one choice.

The full counts per actor and repository grow with history, so a run doesn't
rewrite them: it writes what changed, merged with a few runs before it (see
:func:`state_parts`), and readers add the parts up.  Events of withdrawn
archives are taken back the same way, as negative counts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.expressions import WEEKDAY_NAMES, day_of_week_index, hour_of_day
from forgepulse.operators.counters import after_epoch, count_by, merge_counts, top_k, with_shares
from forgepulse.operators.marks import advance_marks, mark_of, seed_marks
from forgepulse.plans.gold import SUMMARY_COUNTS, merge_summary_states, metrics_to_rows, summary_counts, summary_state
from forgepulse.plans.store import EventStore
from forgepulse.plans.withdrawal import withdrawn_events
from forgepulse.schemas import (
    EVENT_DISTRIBUTION_SCHEMA,
    MARKS_SCHEMA,
    SUMMARY_SCHEMA,
    TEMPORAL_PATTERNS_SCHEMA,
    leaderboard_schema,
)


@dataclass(frozen=True)
class Counter:
    """A keyed counter table: its key columns and columns carried along."""

    table: str
    keys: tuple[str, ...]
    carry: tuple[str, ...] = ()

    def state_schema(self) -> T.StructType:
        fields = [T.StructField(k, T.StringType()) for k in self.keys]
        if self.table == "gold_temporal_patterns":
            fields = [
                T.StructField("hour_of_day", T.IntegerType()),
                T.StructField("day_of_week_index", T.IntegerType()),
                T.StructField("day_of_week_name", T.StringType()),
            ]
        return T.StructType(
            fields
            + [T.StructField("event_count", T.LongType()), T.StructField("last_updated", T.TimestampType())]
        )


EVENT_DISTRIBUTION = Counter("gold_event_distribution", ("event_type",))
TOP_ACTORS = Counter("gold_top_actors", ("actor_login",))
TOP_REPOS = Counter("gold_top_repos", ("repo_name",))
TEMPORAL_PATTERNS = Counter("gold_temporal_patterns", ("hour_of_day", "day_of_week_index"), ("day_of_week_name",))
COUNTERS = [EVENT_DISTRIBUTION, TOP_ACTORS, TOP_REPOS, TEMPORAL_PATTERNS]

SUMMARY_STATE_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in SUMMARY_COUNTS]
)

OUTPUT_SCHEMAS = {
    "gold_summary_metrics": SUMMARY_SCHEMA,
    "gold_event_distribution": EVENT_DISTRIBUTION_SCHEMA,
    "gold_top_actors": leaderboard_schema("actor_login"),
    "gold_top_repos": leaderboard_schema("repo_name"),
    "gold_temporal_patterns": TEMPORAL_PATTERNS_SCHEMA,
    "gold_marks": MARKS_SCHEMA,
}


def counter_delta(counter: Counter, rows: DataFrame) -> DataFrame:
    """Counts of ``rows`` per key of ``counter``."""
    if counter is TEMPORAL_PATTERNS:
        cells = rows.select(
            hour_of_day().alias("hour_of_day"), day_of_week_index().alias("day_of_week_index")
        )
        counted = count_by(cells, ["hour_of_day", "day_of_week_index"])
        return counted.withColumn(
            "day_of_week_name",
            F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_of_week_index")),
        )
    return count_by(rows, list(counter.keys))


def state_table(counter: Counter) -> str:
    """Where a counter keeps its full counts.

    The distribution and the heat map cells publish every key, so the
    published table is also the state; the leaderboards publish ten rows and
    keep the full counts beside them.
    """
    return f"{counter.table}_state" if counter in (TOP_ACTORS, TOP_REPOS) else counter.table


def state_parts(run: int, base: int) -> list[int]:
    """Runs whose written counts add up to the state after ``run``.

    Run ``base`` wrote the whole state.  Let i be the number of runs since: the
    i-th wrote the changes of as many runs as the lowest bit of i says.  So the
    state has at most 1 + log2(i) parts, and a change is rewritten log2(i) times.
    """
    parts, since = [base], run - base
    while since > 0:
        parts.append(base + since)
        since &= since - 1
    return parts


def merged_parts(run: int, base: int) -> list[int]:
    """Earlier runs whose changes ``run`` writes again together with its own."""
    since = run - base
    return [part for part in state_parts(run - 1, base) if part > run - (since & -since)]


@dataclass
class GoldInputs:
    """The gold state a store starts from when it has no committed refresh yet."""

    marks: DataFrame
    event_distribution: DataFrame
    top_actors: DataFrame
    top_repos: DataFrame
    temporal_patterns: DataFrame

    def initial(self, counter: Counter) -> DataFrame:
        df = {
            "gold_event_distribution": self.event_distribution,
            "gold_top_actors": self.top_actors,
            "gold_top_repos": self.top_repos,
            "gold_temporal_patterns": self.temporal_patterns,
        }[counter.table]
        return df.select(*counter.state_schema().names)


@dataclass
class RefreshRun:
    store: EventStore
    area: str
    run_id: int
    retain: int | None = None
    steps: list[tuple[str, Callable[[], None]]] = field(default_factory=list)

    def run(self, upto: int | None = None) -> "RefreshRun":
        """Run the refresh; ``upto`` runs only the first steps, in order (a simulated stop).

        A full run writes the summary and the counter tables as concurrent
        Spark jobs (they read only committed inputs and write their own
        folders; steps of one table follow each other), then the marks, then
        the commit record.
        """
        if upto is not None:
            for _, step in self.steps[:upto]:
                step()
            return self
        by_table: dict[str, list[Callable[[], None]]] = {}
        for name, step in self.steps:
            by_table.setdefault(name, []).append(step)
        last = by_table.pop("gold_marks") + by_table.pop("commit")

        def in_order(steps: list[Callable[[], None]]) -> None:
            for step in steps:
                step()

        with ThreadPoolExecutor(max_workers=max(1, len(by_table))) as pool:
            for future in [pool.submit(in_order, steps) for steps in by_table.values()]:
                future.result()
        in_order(last)
        return self

    def table(self, name: str) -> DataFrame:
        """A gold table as written by this run."""
        return self.store.read(f"{self.area}/{name}", self.run_id, OUTPUT_SCHEMAS[name], key="snapshot")

    def state(self, counter: Counter) -> DataFrame:
        """A counter's full counts after this run."""
        if self.retain is not None or state_table(counter) == counter.table:
            return self.parts(state_table(counter), counter.state_schema(), [self.run_id])
        parts = state_parts(self.run_id, 1)
        rows = self.parts(state_table(counter), counter.state_schema(), parts)
        if len(parts) == 1:
            return rows
        summed = rows.groupBy(*counter.keys).agg(F.sum("event_count").alias("event_count"), F.max("last_updated").alias("last_updated"))
        return summed.where("event_count <> 0")

    def parts(self, table: str, schema: T.StructType, runs: list[int]) -> DataFrame:
        """What several runs of the area wrote to a table."""
        return reduce(DataFrame.unionByName, [self.store.read(f"{self.area}/{table}", run, schema, key="snapshot") for run in runs])


def plan_refresh(
    store: EventStore,
    inputs: GoldInputs,
    stamp: datetime,
    area: str = "gold",
    progress: str = "load",
    retain: int | None = None,
    counters: list[Counter] | None = None,
    with_summary: bool = True,
    k: int = 10,
) -> RefreshRun:
    """Plan one gold refresh over the store's committed loads.

    Steps, one write each: the summary's state and table; for each counter its
    full state and its published table; the marks; then the run's commit
    record.  After a first run over all stored events, the summary and the
    marks read only the loads since; a compaction, which drops rows, makes the
    next run count all stored events anew for the summary.  Withdrawn events
    that an earlier run counted are taken back (not by the high-water-mark
    rule, which doesn't know what it counted); marks never move back.
    """
    if progress not in ("load", "event_time"):
        raise ValueError("progress must be 'load' or 'event_time'")
    counters = counters if counters is not None else COUNTERS
    previous = store.commits(area)
    r = (previous[-1].id + 1) if previous else 1
    covered = previous[-1].covers if previous else 0
    loads = store.commits("silver")
    upto = loads[-1].id if loads else 0
    run = RefreshRun(store, area, r, retain)

    prior_marks = store.latest_snapshot(area, "gold_marks", MARKS_SCHEMA)
    marks_in = prior_marks if prior_marks is not None else inputs.marks.select(*MARKS_SCHEMA.names)
    combined = store.silver()
    since = store.silver_batches(after=covered, upto=upto) if previous else combined
    version = store.compacted_version()
    seeded = seed_marks(marks_in, stamp)
    recount = not previous or (previous[-1].version or 0) != version
    base = r if recount else previous[-1].base
    unseen = range((previous[-1].withdrawals or 0) + 1, store.withdrawals() + 1) if previous else []
    gone, back = (withdrawn_events(store, unseen, covered, side) for side in ("old", "new"))

    def new_rows(counter: Counter) -> DataFrame:
        if progress == "load":
            return after_epoch(store.silver_batches(after=covered, upto=upto))
        return combined.where(F.col("created_at") > mark_of(seeded, counter.table))

    def prior_state(counter: Counter) -> DataFrame:
        prior = store.latest_snapshot(area, state_table(counter), counter.state_schema())
        return prior if prior is not None else inputs.initial(counter)

    def put(df: DataFrame, table: str) -> None:
        store.write(df, f"{area}/{table}", r, key="snapshot")

    def write_summary_state() -> None:
        if recount:
            put(summary_state(combined), "gold_summary_state")
        else:
            changes = [summary_state(since)]
            if unseen:
                taken = summary_state(gone).select("kind", "id", *[(-F.col(c)).alias(c) for c in SUMMARY_COUNTS])
                changes += [summary_state(back), taken]
            if merged_parts(r, base):
                changes.append(run.parts("gold_summary_state", SUMMARY_STATE_SCHEMA, merged_parts(r, base)))
            put(merge_summary_states(reduce(DataFrame.unionByName, changes)), "gold_summary_state")

    def write_summary() -> None:
        parts = run.parts("gold_summary_state", SUMMARY_STATE_SCHEMA, state_parts(r, base))
        put(metrics_to_rows(summary_counts(parts if r == base else merge_summary_states(parts))), "gold_summary_metrics")

    def merged_counts(counter: Counter, prior: DataFrame | None = None) -> DataFrame:
        """The new events' counts added to ``prior``, the counter's whole state by default."""
        delta = counter_delta(counter, new_rows(counter))
        if unseen and progress == "load":
            taken = counter_delta(counter, after_epoch(gone)).withColumn("event_count", -F.col("event_count"))
            delta = delta.unionByName(counter_delta(counter, after_epoch(back))).unionByName(taken)
        whole = prior is None
        merged = merge_counts(prior_state(counter) if whole else prior, delta, list(counter.keys), stamp, carry=list(counter.carry))
        emptied = (F.col("event_count") == 0) & F.col("last_updated").eqNullSafe(F.lit(stamp).cast("timestamp"))
        return merged.where(~emptied) if unseen and whole else merged

    def counter_steps(counter: Counter) -> list[Callable[[], None]]:
        """The writes of one counter, in order."""
        if counter is EVENT_DISTRIBUTION:
            return [lambda: put(with_shares(merged_counts(counter)).select(*EVENT_DISTRIBUTION_SCHEMA.names), counter.table)]
        if counter is TEMPORAL_PATTERNS:
            return [lambda: put(merged_counts(counter).select(*TEMPORAL_PATTERNS_SCHEMA.names), counter.table)]
        key = counter.keys[0]
        # With ``retain``, shares count every merged row of this run, but only the top rows are kept for the next.
        counted = state_table(counter) if retain is None else f"{counter.table}_merged"

        def write_counts() -> None:
            prior = None
            if previous and retain is None:
                parts = merged_parts(r, 1)
                prior = run.parts(counted, counter.state_schema(), parts) if parts else store.spark.createDataFrame([], counter.state_schema())
            put(merged_counts(counter, prior), counted)

        def merged() -> DataFrame:
            return run.state(counter) if retain is None else run.parts(counted, counter.state_schema(), [r])

        def keep_top() -> None:
            put(merged().orderBy(F.col("event_count").desc(), F.col(key).asc_nulls_last()).limit(retain), state_table(counter))

        def write_board() -> None:
            put(top_k(merged(), key, k).withColumn("last_updated", F.lit(stamp).cast("timestamp")), counter.table)

        kept = [] if retain is None else [keep_top]
        return [write_counts, *kept, write_board]

    def write_marks() -> None:
        put(advance_marks(seeded, since, stamp).coalesce(1), "gold_marks")

    def commit() -> None:
        store.commit(area, r, covers=upto, version=version, base=base, withdrawals=store.withdrawals())

    steps: list[tuple[str, Callable[[], None]]] = []
    if with_summary:
        steps += [("gold_summary_metrics", write_summary_state), ("gold_summary_metrics", write_summary)]
    steps += [(c.table, step) for c in counters for step in counter_steps(c)]
    steps += [("gold_marks", write_marks), ("commit", commit)]
    run.steps = steps
    return run
