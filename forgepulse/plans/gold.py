"""Gold data products over stored events: summary, distribution, leaderboards, heat map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.expressions import (
    DEFAULT_BOT_PATTERN,
    WEEKDAY_NAMES,
    day_of_week_index,
    hour_of_day,
    is_bot,
    is_create,
    is_org,
    percent,
)
from forgepulse.operators.counters import after_epoch, count_by, top_k, with_shares

# The eight summary metric labels, in report order.
METRIC_LABELS = [
    "Total Events",
    "Distinct Actors",
    "Distinct Repositories",
    "Create Events",
    "Bot Actors (Distinct)",
    "Bot Events (Total)",
    "Org Actors (Distinct)",
    "Org Events (Total)",
]

#: What a summary state counts per id: all rows, events with an id, creations, bot rows and organisation rows.
SUMMARY_COUNTS = ["all_rows", "ids", "creates", "bot_rows", "org_rows"]


def classify_events(events: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Flag each event as bot, organisation and create event (one row per input row)."""
    return events.select(
        "event_id",
        "actor_login",
        is_bot("actor_login", bot_pattern).alias("is_bot"),
        is_org("org_id").alias("is_org"),
        is_create("event_type").alias("is_create"),
    )


def summary_state(events: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Counts per actor id and per repository id, from which the summary follows.

    Rows have ``kind`` (actor or repo), ``id`` and five counts, which add up
    across batches, unlike distinct counts, and can be taken back.  A hot actor collapses before the
    shuffle, and no row is expanded for the distinct metrics.
    """
    flagged = events.select(
        "actor_id",
        F.col("event_id").isNotNull().alias("_has_id"),
        (is_create("event_type") & F.col("repo_id").isNotNull()).alias("_create"),
        is_bot("actor_login", bot_pattern).alias("_bot"),
        is_org("org_id").alias("_org"),
    )
    actors = flagged.groupBy("actor_id").agg(
        F.count("*").alias("all_rows"),
        F.count_if("_has_id").alias("ids"),
        F.count_if("_create").alias("creates"),
        F.count_if("_bot").alias("bot_rows"),
        F.count_if("_org").alias("org_rows"),
    )
    none = F.lit(0).cast("long")
    repos = events.where(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(F.count("*").alias("all_rows"))
    return actors.select(F.lit("actor").alias("kind"), F.col("actor_id").alias("id"), *SUMMARY_COUNTS).union(
        repos.select(F.lit("repo"), "repo_id", "all_rows", none, none, none, none)
    )


def merge_summary_states(states: DataFrame) -> DataFrame:
    """One state for the events behind the union of several."""
    return states.groupBy("kind", "id").agg(*[F.sum(c).alias(c) for c in SUMMARY_COUNTS])


def summary_counts(state: DataFrame) -> DataFrame:
    """One row with the eight raw metric values (no shares) of a summary state."""
    has_actor = (F.col("kind") == "actor") & F.col("id").isNotNull() & (F.col("all_rows") > 0)
    return state.agg(
        F.coalesce(F.sum("ids"), F.lit(0)).alias("total_events"),
        F.count_if(has_actor).alias("distinct_actors"),
        F.count_if((F.col("kind") == "repo") & (F.col("all_rows") > 0)).alias("distinct_repos"),
        F.coalesce(F.sum("creates"), F.lit(0)).alias("create_events"),
        F.count_if(has_actor & (F.col("bot_rows") > 0)).alias("distinct_bot_actors"),
        F.coalesce(F.sum(F.when(has_actor, F.col("bot_rows"))), F.lit(0)).alias("bot_events"),
        F.count_if(has_actor & (F.col("org_rows") > 0)).alias("distinct_org_actors"),
        F.coalesce(F.sum(F.when(has_actor, F.col("org_rows"))), F.lit(0)).alias("org_events"),
    )


def metrics_to_rows(counts: DataFrame) -> DataFrame:
    """Unpivot the one-row metric values into the eight labelled rows with shares.

    ``inline`` over an array of structs emits the eight rows from the single
    input row, so the values are computed once and not re-read per label.
    """
    c = F.col
    entries = [
        (METRIC_LABELS[0], c("total_events"), None),
        (METRIC_LABELS[1], c("distinct_actors"), None),
        (METRIC_LABELS[2], c("distinct_repos"), None),
        (METRIC_LABELS[3], c("create_events"), None),
        (METRIC_LABELS[4], c("distinct_bot_actors"), percent(c("distinct_bot_actors"), c("distinct_actors"))),
        (METRIC_LABELS[5], c("bot_events"), percent(c("bot_events"), c("total_events"))),
        (METRIC_LABELS[6], c("distinct_org_actors"), percent(c("distinct_org_actors"), c("distinct_actors"))),
        (METRIC_LABELS[7], c("org_events"), percent(c("org_events"), c("total_events"))),
    ]
    structs = [
        F.struct(
            F.lit(label).alias("metric_name"),
            value.cast("long").alias("value"),
            (share if share is not None else F.lit(None)).cast("double").alias("percentage"),
        )
        for label, value, share in entries
    ]
    return counts.select(F.inline(F.array(*structs)))


def summary_metrics(events: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Eight headline metrics over all events, repeats and all-NULL rows included.

    'Total Events' counts non-NULL ids; the distinct metrics count distinct
    non-NULL ids; the bot and org rows use the login-substring and org-id
    rules.  Shares are against Distinct Actors or Total Events, rounded
    half-up to two decimals, NULL for a zero denominator.
    """
    return metrics_to_rows(summary_counts(summary_state(events, bot_pattern)))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per event type over events after the epoch (NULL type is a group)."""
    return count_by(after_epoch(events), ["event_type"])


def event_distribution(events: DataFrame) -> DataFrame:
    """Event count and share per event type over events after the epoch."""
    return with_shares(event_type_counts(events)).select("event_type", "event_count", "percentage")


def leaderboard(events: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top ``k`` values of ``key`` by row count with rank and share of all rows.

    Only rows after the epoch count.  The share is against all counted rows,
    taken before the cut; ties go by ``key`` ascending, NULL last.
    """
    counts = count_by(after_epoch(events), [key])
    return top_k(counts, key, k)


def top_actors(events: DataFrame, k: int = 10) -> DataFrame:
    """Most active logins (a renamed actor counts under each login)."""
    return leaderboard(events, "actor_login", k)


def top_repos(events: DataFrame, k: int = 10) -> DataFrame:
    """Most active repository names."""
    return leaderboard(events, "repo_name", k)


def temporal_cells(events: DataFrame) -> DataFrame:
    """Rows per UTC (hour of day, weekday) cell over events after the epoch."""
    cells = after_epoch(events).select(
        hour_of_day().alias("hour_of_day"),
        day_of_week_index().alias("day_of_week_index"),
    )
    counted = count_by(cells, ["hour_of_day", "day_of_week_index"])
    return counted.select(
        "hour_of_day",
        "day_of_week_index",
        F.element_at(
            F.array(*[F.lit(n) for n in WEEKDAY_NAMES]),
            F.col("day_of_week_index"),
        ).alias("day_of_week_name"),
        "event_count",
    )


def temporal_patterns(events: DataFrame) -> DataFrame:
    """Event counts per UTC hour of day and weekday; empty cells have no row."""
    return temporal_cells(events)
