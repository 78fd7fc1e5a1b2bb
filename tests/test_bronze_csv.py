"""CSV staging of bronze records round-trips exactly."""

import os
import tempfile
from datetime import datetime, timezone

from forgepulse.schemas import RAW_SCHEMA
from forgepulse.sources.bronze import read_bronze_csv, write_bronze_csv

# Made-up payload texts that stress the CSV dialect.
TRICKY = ['{"a":"b\\"c"}', "", None, " lead", "trail ", "x,y", "line1\nline2", 'q""q', '"', "\\", '\\"',
          "tab\there", "ünïcødé 文字", '""', "#hash", "a\r\nb", ",", "\\n"]


def test_tricky_payloads_round_trip(spark):
    ts = datetime(2025, 4, 18, 0, 7, 49, 251819, tzinfo=timezone.utc)
    df = spark.createDataFrame([(i, 7, ts, f"f{i}.json.gz", v) for i, v in enumerate(TRICKY)], RAW_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bronze")
    write_bronze_csv(df, path)
    assert sorted(read_bronze_csv(spark, path).collect()) == sorted(df.collect())


def test_dataset_raw_events_round_trip(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_events.parquet")).select(*RAW_SCHEMA.names)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bronze")
    write_bronze_csv(raw, path)
    back = read_bronze_csv(spark, path)
    assert back.count() == raw.count()
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_large_tables_are_read_by_many_tasks(spark):
    ts = datetime(2025, 4, 18, tzinfo=timezone.utc)
    df = spark.createDataFrame([(i, 7, ts, "f.json.gz", "two\nlines") for i in range(95)], RAW_SCHEMA).coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bronze")
    write_bronze_csv(df, path, rows_per_file=10)
    back = read_bronze_csv(spark, path)
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(df.collect())
