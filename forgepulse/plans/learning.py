"""Learned jobs: a per-actor bot classifier and an hourly volume forecast.

Both are Spark jobs end to end: features are keyed aggregations over stored
events, the classifier is Spark MLlib logistic regression, and the forecast
is a seasonal profile computed with grouped aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.expressions import DEFAULT_BOT_PATTERN, is_bot
from forgepulse.plans.reports import latest_reviews

# Activity and login features of one actor, in model order.
ACTOR_FEATURES = [
    "log_events",
    "log_repos",
    "type_variety",
    "night_share",
    "weekend_share",
    "hour_spread",
    "push_share",
    "create_share",
    "log_events_per_day",
    "rule_bot",
    "login_bot_any_case",
    "login_bot_suffix",
    "login_runner_suffix",
]


def actor_features(events: DataFrame, bot_pattern: str = DEFAULT_BOT_PATTERN) -> DataFrame:
    """One row per actor id with activity and login features.

    Bots post at any hour and on any day; people post mostly by day and on
    weekdays.  All features come from one keyed aggregation per actor (plus a
    per-actor distinct count of repositories and active days).
    """
    rows = events.where(F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
    hour = F.hour("created_at")
    dow = F.dayofweek("created_at")
    per_actor = rows.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("event_type").alias("types"),
        F.count_distinct(F.to_date("created_at")).alias("days"),
        F.avg(((hour < 7) | (hour >= 22)).cast("double")).alias("night_share"),
        F.avg(dow.isin(1, 7).cast("double")).alias("weekend_share"),
        F.stddev_pop(hour.cast("double")).alias("hour_spread"),
        F.coalesce(F.avg((F.col("event_type") == "PushEvent").cast("double")), F.lit(0.0)).alias("push_share"),
        F.coalesce(F.avg((F.col("event_type") == "CreateEvent").cast("double")), F.lit(0.0)).alias("create_share"),
        F.max(F.struct("created_at", "actor_login"))["actor_login"].alias("actor_login"),
    )
    login = F.coalesce(F.col("actor_login"), F.lit(""))
    return per_actor.select(
        "actor_id",
        "actor_login",
        "events",
        F.log1p("events").alias("log_events"),
        F.log1p("repos").alias("log_repos"),
        F.col("types").cast("double").alias("type_variety"),
        "night_share",
        "weekend_share",
        F.coalesce("hour_spread", F.lit(0.0)).alias("hour_spread"),
        "push_share",
        "create_share",
        F.log1p(F.col("events") / F.col("days")).alias("log_events_per_day"),
        is_bot("actor_login", bot_pattern).cast("double").alias("rule_bot"),
        F.lower(login).contains("bot").cast("double").alias("login_bot_any_case"),
        login.endswith("[bot]").cast("double").alias("login_bot_suffix"),
        login.endswith("-runner").cast("double").alias("login_runner_suffix"),
    )


@dataclass
class BotClassifier:
    model: PipelineModel
    holdout_accuracy: float
    holdout_log_loss: float


def labelled_actors(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features joined to each actor's latest manual review (``label`` 1.0 = bot)."""
    latest = latest_reviews(labels).select("actor_id", F.col("is_bot").cast("double").alias("label"))
    return features.join(latest, "actor_id")


def holdout_flag(key: str = "actor_id", percent: int = 20) -> F.Column:
    """Deterministic split: an actor is held out when its hashed id falls in ``percent``%."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(percent)


def train_bot_classifier(features: DataFrame, labels: DataFrame, holdout_percent: int = 20) -> BotClassifier:
    """Fit logistic regression on labelled actors and score a held-out share of them."""
    data = labelled_actors(features, labels).withColumn("_holdout", holdout_flag(percent=holdout_percent))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ACTOR_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(~F.col("_holdout")))
    held = model.transform(data.where(F.col("_holdout")))
    p = vector_to_array(F.col("probability"))[1]
    eps = F.lit(1e-12)
    log_loss = -(F.col("label") * F.log(F.greatest(p, eps)) + (1 - F.col("label")) * F.log(F.greatest(1 - p, eps)))
    scores = held.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(log_loss).alias("log_loss"),
    ).first()
    return BotClassifier(model, float(scores["accuracy"] or 0.0), float(scores["log_loss"] or 0.0))


def score_actors(classifier: BotClassifier, features: DataFrame) -> DataFrame:
    """Per-actor bot probability and decision, alongside the login-substring rule."""
    scored = classifier.model.transform(features)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "actor_id",
        "actor_login",
        "events",
        probability.alias("bot_probability"),
        (F.col("prediction") == 1.0).alias("is_bot"),
        (F.col("rule_bot") == 1.0).alias("rule_bot"),
    )


@dataclass
class ForecastSpec:
    horizon_hours: int = 24
    lookback_days: int = 14


def hourly_type_series(events: DataFrame) -> DataFrame:
    """Gap-free hourly counts per event type over the whole observed span.

    The span comes from the global first and last hour; each event type row
    expands to the span with ``sequence`` (one generated row per hour), and
    the counts are left-joined in, so no two large inputs are paired.
    """
    # a struct equals another whose field is null too, so the null type joins like any other
    timed = events.where(F.col("created_at").isNotNull()).select(
        F.struct("event_type").alias("event_type"), F.date_trunc("hour", "created_at").alias("hour_start")
    )
    counts = timed.groupBy("event_type", "hour_start").agg(F.count(F.lit(1)).alias("events"))
    lo = counts.agg(F.min("hour_start")).scalar()
    hi = counts.agg(F.max("hour_start")).scalar()
    types = counts.select("event_type").distinct()
    grid = types.select(
        "event_type", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return grid.join(counts, ["event_type", "hour_start"], "left").select(
        "event_type.event_type", "hour_start", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def forecast_hourly_volume(series: DataFrame, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Forecast the next ``horizon_hours`` of events per type from a seasonal profile.

    For each type, hour of day and day kind (weekday or weekend), the
    forecast is the mean count of that slot over the last ``lookback_days``
    of the series, scaled by the ratio of the last week's volume to the
    lookback mean (a simple level adjustment).
    """
    # The last observed hour is read once (one small aggregation) and used as a literal.
    last = F.lit(series.agg(F.max("hour_start")).first()[0]).cast("timestamp")
    start = last - F.expr(f"INTERVAL {spec.lookback_days} DAYS")
    series = series.withColumn("event_type", F.struct("event_type"))
    recent = series.where(F.col("hour_start") > start)
    kind = F.dayofweek("hour_start").isin(1, 7)
    profile = recent.groupBy(
        "event_type", F.hour("hour_start").alias("hod"), kind.alias("weekend")
    ).agg(F.avg("events").alias("slot_mean"))
    week = recent.where(F.col("hour_start") > last - F.expr("INTERVAL 7 DAYS"))
    level = (
        recent.groupBy("event_type").agg(F.avg("events").alias("lookback_mean"))
        .join(week.groupBy("event_type").agg(F.avg("events").alias("week_mean")), "event_type")
        .select(
            "event_type",
            F.when(F.col("lookback_mean") > 0, F.col("week_mean") / F.col("lookback_mean"))
            .otherwise(F.lit(1.0))
            .alias("level"),
        )
    )
    future = series.select("event_type").distinct().select(
        "event_type",
        F.explode(
            F.sequence(
                last + F.expr("INTERVAL 1 HOUR"),
                last + F.expr(f"INTERVAL {spec.horizon_hours} HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start"),
    )
    slots = future.select(
        "event_type", "hour_start", F.hour("hour_start").alias("hod"), kind.alias("weekend")
    )
    return (
        slots.join(profile, ["event_type", "hod", "weekend"], "left")
        .join(level, "event_type", "left")
        .select(
            "event_type.event_type",
            "hour_start",
            (F.coalesce("slot_mean", F.lit(0.0)) * F.coalesce("level", F.lit(1.0))).alias("forecast"),
        )
    )
