"""Bronze records staged as CSV objects, as an ingestion connector lands them.

The JSON payload must survive the round trip byte for byte, so the CSV
dialect is fixed on both sides: quotes are escaped by doubling them (the
default backslash escape would corrupt JSON such as ``"a\\"b"``), leading and
trailing blanks are kept, NULL is an unquoted empty field while an empty
string is ``""``, timestamps keep microseconds, and quoted fields may span
lines.  Reads always use an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.schemas import RAW_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# Spark's reader maps a quoted empty field to ``emptyValue`` and only then
# compares with ``nullValue``; reading quoted empties as this marker keeps them
# apart from NULL, and the marker is turned back into an empty string.
_EMPTY_MARK = "\u0000forgepulse:empty\u0000"

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": _EMPTY_MARK}


def write_bronze_csv(records: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write bronze records as CSV objects with a header (replacing ``path``).

    Quoted fields may span lines, so one task must read a whole object.  None
    holds more than ``rows_per_file`` records, about 100 MB at 1 KB each, so a
    large table is read by many tasks.
    """
    records.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_bronze_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read CSV-staged bronze records back with an explicit schema."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    restored = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*restored)
