"""Operational and activity reports over raw records and stored events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.expressions import (
    DEFAULT_BOT_PATTERN,
    archive_hour_from_name,
    is_bot,
)
from forgepulse.operators.counters import top_k
from forgepulse.operators.parse import FIELD_PATHS, typed_event_columns, with_json_fields
from forgepulse.schemas import SILVER_COLUMNS

_MAX_LONG = 9223372036854775807


def actor_login_history(events: DataFrame) -> DataFrame:
    """Every login each actor id used, with first and last time seen and event counts.

    Logins are compared exactly.  The per-actor login count is a window over
    the already grouped (actor, login) rows, so it touches one row per login.
    """
    per_login = (
        events.where(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull())
        .groupBy("actor_id", "actor_login")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return per_login.withColumn(
        "logins_for_actor", F.count(F.lit(1)).over(Window.partitionBy("actor_id")).cast("long")
    )


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Events and distinct actors per UTC day and event type."""
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("actor_id").alias("distinct_actors"))
    )


def daily_active_actors(events: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Per UTC day: events, active actors, active repositories and active bot actors.

    Distinct actors and bot actors come from one (day, actor) pre-aggregation
    instead of two distinct aggregates; repositories from a (day, repo) one.
    """
    timed = events.where(F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))
    per_actor = timed.groupBy("day", "actor_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(is_bot("actor_login", bot_pattern)).alias("bot")
    )
    actors = per_actor.groupBy("day").agg(
        F.sum("n").alias("events"),
        F.count("actor_id").alias("active_actors"),
        F.count_if(F.col("actor_id").isNotNull() & F.col("bot")).alias("bot_actors"),
    )
    repos = (
        timed.where(F.col("repo_id").isNotNull())
        .select("day", "repo_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_repos"))
    )
    return actors.join(repos, "day", "left").select(
        "day",
        F.col("events").cast("long"),
        "active_actors",
        F.coalesce("active_repos", F.lit(0)).cast("long").alias("active_repos"),
        "bot_actors",
    )


def org_activity(events: DataFrame) -> DataFrame:
    """Per organisation id: smallest login seen, events, actors, repositories, first and last event.

    Actors and repositories are counted in two levels each, so no row is
    expanded and a busy organisation is spread over its actors.
    """
    own = events.where(F.col("org_id").isNotNull())
    actors = (
        own.groupBy("org_id", "actor_id")
        .agg(
            F.min("org_login").alias("org_login"),
            F.count(F.lit(1)).alias("events"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .groupBy("org_id")
        .agg(
            F.min("org_login").alias("org_login"),
            F.sum("events").alias("events"),
            F.count("actor_id").alias("actors"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    repos = own.select("org_id", "repo_id").distinct().groupBy("org_id").agg(F.count("repo_id").alias("repos"))
    return actors.join(repos, "org_id").select("org_id", "org_login", "events", "actors", "repos", "first_seen", "last_seen")


def bot_activity_by_type(events: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Events and distinct actors per (bot rule, event type), all rows included."""
    return events.groupBy(is_bot("actor_login", bot_pattern).alias("is_bot"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("actor_id").alias("actors")
    )


def latest_repo_name() -> Column:
    """Aggregate: the name in a group's latest row (NULL times lowest), ties to the smallest non-NULL name.

    It is the ``min`` of a struct that starts with the negated time, so it is
    found in the same pass as other aggregates.
    """
    time_key = F.coalesce(-F.unix_micros("created_at"), F.lit(_MAX_LONG))
    pick = F.struct(time_key.alias("t"), F.col("repo_name").isNull().alias("no_name"), F.col("repo_name"))
    return F.min(pick)["repo_name"].alias("repo_name")


def repo_activity_profile(events: DataFrame) -> DataFrame:
    """Per repository id: latest name, events, actors, pushes, first and last event."""
    return (
        events.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            latest_repo_name(),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("actor_id").alias("actors"),
            F.count_if(F.col("event_type") == F.lit("PushEvent")).alias("push_events"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def hourly_event_series(events: DataFrame) -> DataFrame:
    """Gap-free hourly counts from the earliest to the latest event hour.

    The hour range is generated from the one-row min/max and has one row
    per hour of the span, which stays small however many events there are.
    """
    hours = events.where(F.col("created_at").isNotNull()).select(
        F.date_trunc("hour", "created_at").alias("hour_start")
    )
    counts = hours.groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"))
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    every = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return every.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def activity_anomaly_hours(series: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose count is more than ``threshold`` population deviations from its hour-of-day mean."""
    stats = series.groupBy(F.hour("hour_start").alias("hod")).agg(
        F.avg("events").alias("expected"), F.stddev_pop("events").alias("s")
    )
    joined = series.withColumn("hod", F.hour("hour_start")).join(F.broadcast(stats), "hod")
    return joined.where(
        (F.col("s") > 0) & (F.abs(F.col("events") - F.col("expected")) > F.lit(threshold) * F.col("s"))
    ).select(
        "hour_start",
        "events",
        F.col("expected").cast("double").alias("expected"),
        ((F.col("events") - F.col("expected")) / F.col("s")).alias("z"),
    )


def latest_reviews(labels: DataFrame) -> DataFrame:
    """The latest review per actor id: greatest ``reviewed_at``, ties to the greatest ``review_id``."""
    latest = labels.groupBy("actor_id").agg(
        F.max(F.struct("reviewed_at", "review_id", "actor_login", "is_bot", "reviewer")).alias("r")
    )
    return latest.select("actor_id", "r.*")


def bot_rule_vs_labels(labels: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """Actors per (manual label, login rule) pair, over each actor's latest review with a login."""
    latest = latest_reviews(labels).where(F.col("actor_login").isNotNull())
    return latest.groupBy(
        F.col("is_bot").alias("labelled_bot"), is_bot("actor_login", bot_pattern).alias("rule_bot")
    ).agg(F.count(F.lit(1)).alias("actors"))


def silver_quality_report(events: DataFrame) -> DataFrame:
    """One-row validation of the stored events table.

    One keyed aggregation per event id (distinct whole rows counted with
    NULL equal to NULL) followed by a global sum.
    """
    all_null = F.lit(True)
    for c in SILVER_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    per_id = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*SILVER_COLUMNS)).alias("variants"),
        F.count_if(all_null).alias("all_null"),
        F.count_if(F.col("created_at").isNull()).alias("no_time"),
        F.count_if(F.col("repo_id").isNull()).alias("no_repo"),
    )
    has_id = F.col("event_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("long").alias("null_event_ids"),
        F.coalesce(F.sum("all_null"), F.lit(0)).cast("long").alias("all_null_rows"),
        F.coalesce(F.sum(F.when(has_id, F.col("n") - 1)), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(has_id & (F.col("variants") > 1)).alias("conflicting_ids"),
        F.coalesce(F.sum("no_time"), F.lit(0)).cast("long").alias("null_created_at"),
        F.coalesce(F.sum("no_repo"), F.lit(0)).cast("long").alias("null_repo_id"),
    )


def payload_field_quality(raw: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Per needed field: present, missing and unusable counts over valid JSON objects.

    One pass: the payload is parsed once, every count is a conditional count
    in a single global aggregation, and the nine fields are unpivoted last.
    """
    staged = with_json_fields(raw.where(F.col(payload_col).isNotNull()).select(payload_col), payload_col)
    fields = F.col("_f")
    typed = typed_event_columns(fields)
    typed_by_path = dict(zip(FIELD_PATHS, typed))
    aggs = [F.count_if(~fields["is_object"]).alias("invalid")]
    for i, path in enumerate(FIELD_PATHS):
        text = fields[path.replace(".", "_")]
        valid = fields["is_object"]
        aggs += [
            F.count_if(valid & text.isNotNull()).alias(f"p{i}"),
            F.count_if(valid & text.isNull()).alias(f"m{i}"),
            F.count_if(valid & text.isNotNull() & typed_by_path[path].isNull()).alias(f"u{i}"),
        ]
    totals = staged.agg(*aggs)
    rows = [
        F.struct(
            F.lit(path).alias("field"),
            F.col(f"p{i}").alias("present"),
            F.col(f"m{i}").alias("missing"),
            F.col(f"u{i}").alias("unusable"),
            F.col("invalid").alias("invalid_payloads"),
        )
        for i, path in enumerate(FIELD_PATHS)
    ]
    return totals.select(F.inline(F.array(*rows)))


def late_arrival_report(parsed: DataFrame) -> DataFrame:
    """Per archive file: rows, rows created before the file's hour, and the greatest lateness.

    ``parsed`` is :func:`parse_events` output carrying ``source_file``.  Rows
    whose file name is not an hourly archive name are left out.
    """
    rows = parsed.where(F.col("created_at").isNotNull()).withColumn(
        "archive_hour", archive_hour_from_name("source_file")
    )
    rows = rows.where(F.col("archive_hour").isNotNull())
    late = F.col("created_at") < F.col("archive_hour")
    lateness = F.call_function(
        "div", F.unix_micros("archive_hour") - F.unix_micros("created_at"), F.lit(1_000_000)
    )
    return rows.groupBy("source_file", "archive_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lateness)).cast("long").alias("max_lateness_seconds"),
    )


def redelivery_report(raw: DataFrame, parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ingest run: raw rows, distinct raw ids, distinct event ids, and those already stored.

    ``parsed`` is :func:`parse_events` output carrying ``sync_id``.  Distinct
    (run, event id) pairs are flagged against the distinct stored ids with a
    keyed join, then counted per run.
    """
    per_run = raw.groupBy("sync_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("raw_id").alias("distinct_raw_ids")
    )
    ids = stored.select("event_id").where(F.col("event_id").isNotNull()).distinct().withColumn(
        "_stored", F.lit(1)
    )
    pairs = parsed.where(F.col("event_id").isNotNull()).select("sync_id", "event_id").distinct()
    flagged = pairs.join(ids, "event_id", "left").groupBy("sync_id").agg(
        F.count(F.lit(1)).alias("event_ids"), F.count("_stored").alias("stored_event_ids")
    )
    return per_run.join(flagged, "sync_id", "left").select(
        "sync_id",
        "raw_rows",
        "distinct_raw_ids",
        F.coalesce("event_ids", F.lit(0)).cast("long").alias("event_ids"),
        F.coalesce("stored_event_ids", F.lit(0)).cast("long").alias("stored_event_ids"),
    )


def repo_rename_history(events: DataFrame) -> DataFrame:
    """Repository ids seen under more than one name, one row per (id, name).

    Leaderboards key repositories by name while the summary counts ids, so a
    rename splits one repository across leaderboard rows; this report shows
    where.  Names are compared exactly; repeats count.
    """
    per_name = (
        events.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull())
        .groupBy("repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    named = per_name.withColumn(
        "names_for_repo", F.count(F.lit(1)).over(Window.partitionBy("repo_id")).cast("long")
    )
    return named.where(F.col("names_for_repo") > 1)


def org_leaderboard(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organisations with most events, with their share of all organisation events.

    Organisations are identified by id and shown with the smallest login
    seen; ties go by id ascending.
    """
    per_org = events.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.min("org_login").alias("org_login")
    )
    ranked = top_k(per_org, "org_id", k, share="percentage_of_org_events")
    logins = per_org.select("org_id", "org_login")
    return ranked.join(logins, "org_id").select(
        "rank", "org_id", "org_login", "event_count", "percentage_of_org_events"
    )


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Rejected raw records per archive file and reason, to find broken archives."""
    return rejects.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
