"""Scalar expressions: shares, id and time parsing, archive names, classification rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forgepulse.functions import (
    archive_hour_from_name,
    archive_name,
    is_bot,
    is_create,
    month_back,
    percent,
    to_long_strict,
    to_utc_timestamp_strict,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "n,d,want", [(1, 32, 3.13), (201, 20000, 1.01), (23, 160, 14.38), (0, 0, None), (1, 3, 33.33), (2, 3, 66.67)]
)
def test_percent_rounds_half_up_exactly(spark, n, d, want):
    assert one(spark, percent(F.lit(n), F.lit(d))) == want


def test_percent_at_a_half_hundredth_rounds_up(spark):
    # 1/800 = 0.125 %
    assert one(spark, percent(F.lit(1), F.lit(800))) == 0.13


@pytest.mark.parametrize(
    "run,name",
    [
        ("2024-03-31 05:05:00", "2024-02-29-5.json.gz"),
        ("2023-03-31 05:05:00", "2023-02-28-5.json.gz"),
        ("2024-01-15 00:05:00", "2023-12-15-0.json.gz"),
        ("2025-03-30 05:07:00", "2025-02-28-5.json.gz"),
    ],
)
def test_archive_of_a_run_is_one_month_back(spark, run, name):
    hour = month_back(F.date_trunc("hour", F.lit(run).cast("timestamp")))
    assert one(spark, archive_name(hour)) == name


def test_archive_hour_from_name(spark):
    assert one(spark, archive_hour_from_name(F.lit("2025-03-18-7.json.gz"))) == datetime(2025, 3, 18, 7)
    assert one(spark, archive_hour_from_name(F.lit("latest_data.json"))) is None
    assert one(spark, archive_hour_from_name(F.lit("2025-03-18-24.json.gz"))) is None


@pytest.mark.parametrize(
    "text,want", [("12", 12), ("-5", -5), ("x", None), ("1.5", None), (" 12", None), ("", None), ("1e3", None)]
)
def test_ids_must_be_base_ten_integers(spark, text, want):
    assert one(spark, to_long_strict(F.lit(text))) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-01-01T01:00:00+02:00", datetime(2023, 12, 31, 23, 0, 0)),
        ("2025-03-18T00:24:39Z", datetime(2025, 3, 18, 0, 24, 39)),
        ("2025-03-18 00:24:39", datetime(2025, 3, 18, 0, 24, 39)),
        ("2025-03-18", datetime(2025, 3, 18)),
        ("2025-03-18T00:24:39.5Z", datetime(2025, 3, 18, 0, 24, 39, 500000)),
        ("x", None),
        ("yesterday", None),
        ("2025", None),
        ("2025-02-30", None),
        ("", None),
    ],
)
def test_times_are_iso_8601_in_utc(spark, text, want):
    assert one(spark, to_utc_timestamp_strict(F.lit(text))) == want


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        v = spark.range(1).select(F.unix_seconds(to_utc_timestamp_strict(F.lit("2025-03-18"))).alias("v")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v["v"] == int(datetime(2025, 3, 18).replace(tzinfo=__import__("datetime").timezone.utc).timestamp())


@pytest.mark.parametrize(
    "login,want", [("abbott", True), ("BotMaster", False), ("helper[bot]", True), (None, False), ("x-runner", False)]
)
def test_bot_rule_is_a_case_sensitive_substring(spark, login, want):
    assert one(spark, is_bot(F.lit(login).cast("string"))) is want


def test_create_rule(spark):
    assert one(spark, is_create(F.lit("CreateEvent"))) is True
    assert one(spark, is_create(F.lit("createevent"))) is False
    assert one(spark, is_create(F.lit(None).cast("string"))) is False


def test_views_answer_sql(spark, sf001):
    from forgepulse.sources.tables import register_views

    register_views(spark, sf001, ["silver_events"])
    n = spark.sql("SELECT count(*) AS n FROM silver_events").first()["n"]
    assert n == spark.read.parquet(f"{sf001}/silver_events.parquet").count()
