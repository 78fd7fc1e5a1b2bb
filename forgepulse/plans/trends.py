"""How activity moves over time: actor cohorts, trending repositories and pushed commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.expressions import percent
from forgepulse.operators.parse import json_string, parse_events
from forgepulse.plans.reports import latest_repo_name


def actor_cohorts(events: DataFrame) -> DataFrame:
    """Actors by week of first event, with their activity in each later week.

    Weeks start on Monday, UTC.  Events are first reduced to one row per actor
    and week, so an actor's first week is found among few rows.  All of a
    cohort is active in its first week, which gives the cohort's size.
    """
    timed = events.where(F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
    weeks = timed.groupBy("actor_id", F.to_date(F.date_trunc("week", "created_at")).alias("active_week")).agg(
        F.count(F.lit(1)).alias("events")
    )
    first = F.min("active_week").over(Window.partitionBy("actor_id"))
    cells = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "active_week").agg(
        F.count(F.lit(1)).alias("active_actors"), F.sum("events").alias("events")
    )
    size = F.first("active_actors").over(Window.partitionBy("cohort_week").orderBy("active_week"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_week",
        "active_week",
        (F.date_diff("active_week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "cohort_size",
        "active_actors",
        "events",
        percent("active_actors", "cohort_size").alias("percentage"),
    )


def trending_repos(events: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` repositories that gained most active people over the last ``days``.

    Distinct actors of the latest ``days`` are compared with those of as many
    days before; ties go to the smaller id.  Names, which may have changed, are
    looked up for the ``k`` repositories alone.
    """
    used = events.where("repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL")
    latest = used.agg(F.max("created_at")).scalar()
    recent = F.col("created_at") > latest - F.make_dt_interval(F.lit(days))
    people = (
        used.where(F.col("created_at") > latest - F.make_dt_interval(F.lit(2 * days)))
        .groupBy("repo_id", "actor_id")
        .agg(F.bool_or(recent).alias("recent"), F.bool_or(~recent).alias("earlier"))
    )
    counts = people.groupBy("repo_id").agg(
        F.count_if("recent").alias("recent_actors"), F.count_if("earlier").alias("earlier_actors")
    )
    growth = counts.withColumn("growth", F.col("recent_actors") - F.col("earlier_actors")).where("growth > 0")
    order = [F.col("growth").desc(), F.col("repo_id").asc()]
    top = growth.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    named = events.join(F.broadcast(top.select("repo_id")), "repo_id", "left_semi").groupBy("repo_id").agg(latest_repo_name())
    return top.join(named, "repo_id").select("rank", "repo_id", "repo_name", "recent_actors", "earlier_actors", "growth")


def pushed_commits(payload: str) -> Column:
    """The commits of a push event's JSON text that have a string ``sha``, as (sha, email)."""

    def read(commit: str) -> Column:
        return F.from_json(payload, f"payload struct<commits array<{commit}>>")["payload"]["commits"]

    def texts(sha: Column, email: Column) -> Column:
        return F.struct(json_string(sha).alias("sha"), json_string(email).alias("email"))

    # Objects may repeat a key, which variants refuse; a list with other things in it reads as variants only.
    objects = F.transform(read("struct<sha variant, author struct<email variant>>"), lambda c: texts(c["sha"], c["author"]["email"]))
    mixed = F.transform(
        read("variant"),
        lambda c: texts(F.try_variant_get(c, "$.sha", "variant"), F.try_variant_get(c, "$.author.email", "variant")),
    )
    found = F.coalesce(objects, mixed)
    return F.filter(F.coalesce(found, F.array().cast("array<struct<sha:string,email:string>>")), lambda c: c["sha"].isNotNull())


def repo_commit_activity(raw: DataFrame) -> DataFrame:
    """Pushes, commits and commit authors per repository, from raw event records.

    Every push, sha and email becomes one row per repository before they are
    counted, so records sent again change nothing and a busy repository is
    spread over many tasks.
    """
    parsed = parse_events(raw, keep=("payload",)).where("event_type = 'PushEvent' AND event_id IS NOT NULL AND repo_id IS NOT NULL")
    commits = parsed.withColumn("commits", pushed_commits("payload"))

    def things(kind: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    each = F.concat(
        things("push", F.array(F.col("event_id").cast("string"))),
        things("commit", F.col("commits.sha")),
        things("author", F.array_compact("commits.email")),
    )
    once = (
        commits.select("repo_id", "created_at", F.inline(each))
        .groupBy("repo_id", "kind", "value")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    )
    return once.groupBy("repo_id").agg(
        F.count_if(F.col("kind") == "push").alias("pushes"),
        F.count_if(F.col("kind") == "commit").alias("commits"),
        F.count_if(F.col("kind") == "author").alias("authors"),
        F.min("first").alias("first_push"),
        F.max("last").alias("last_push"),
    )
