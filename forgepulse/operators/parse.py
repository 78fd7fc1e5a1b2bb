"""Bronze to typed events: payload filtering, JSON flattening and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.expressions import to_long_strict, to_utc_timestamp_strict

# Fields read from each event.  Ids and times stay text until they are checked; names stay variants, which
# tell a JSON string from a number or an object.  ``end`` belongs to the marker behind the event.
_TEXT, _ANY = T.StringType(), T.VariantType()
_EVENT_FIELDS = T.StructType(
    [T.StructField("id", _TEXT), T.StructField("type", _ANY), T.StructField("created_at", _TEXT)]
    + [
        T.StructField(name, T.StructType([T.StructField("id", _TEXT), T.StructField(label, _ANY)]))
        for name, label in (("actor", "login"), ("repo", "name"), ("org", "login"))
    ]
    + [T.StructField("end", _TEXT)]
)
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON paths behind each stored column, in the order the payload quality report lists them.
FIELD_PATHS = [
    "id",
    "type",
    "created_at",
    "actor.id",
    "actor.login",
    "repo.id",
    "repo.name",
    "org.id",
    "org.login",
]


def drop_null_payloads(raw: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Keep raw records that carry a payload; empty or malformed text passes."""
    return raw.where(F.col(payload_col).isNotNull())


def json_string(value: Column) -> Column:
    """A variant's text if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def with_json_fields(df: DataFrame, payload_col: str = "payload", name: str = "_f") -> DataFrame:
    """Add a struct column ``name`` with every needed field: ids and times as text, names as variants.

    The struct also carries ``is_object``.  Spark's parser stops after the
    first value and ignores what follows, so the payload is parsed as the first
    of two elements of a list.  The second is a marker that holds the payload's
    hash, which no payload can contain: text that is cut off, closes the list
    early, or has anything before or after the object, gives another list.  The
    parsed value is referenced by every field, so Catalyst keeps its projection
    instead of parsing again per field.  A field of another shape, such as a
    string that holds an object, is NULL and leaves the others as they are.
    """
    mark = F.xxhash64(payload_col).cast("string")
    wrapped = F.concat(F.lit("["), F.col(payload_col), F.lit(',{"end":"'), mark, F.lit('"}]'))
    parsed = df.withColumns({"_top": F.from_json(wrapped, T.ArrayType(_EVENT_FIELDS), _PARSE_OPTIONS), "_mark": mark})
    event, end = F.get("_top", F.lit(0)), F.get("_top", F.lit(1))["end"]
    is_object = F.coalesce((F.size("_top") == 2) & event.isNotNull() & (end == F.col("_mark")), F.lit(False))

    def text(path: str) -> Column:
        value = event
        for part in path.split("."):
            value = value[part]
        if part in ("type", "login", "name"):
            value = F.when(~F.is_variant_null(value), value)
        return F.when(is_object, value).alias(path.replace(".", "_"))

    return parsed.withColumn(name, F.struct(is_object.alias("is_object"), *map(text, FIELD_PATHS))).drop("_top", "_mark")


def typed_event_columns(fields: Column) -> list[Column]:
    """The nine typed event columns from a :func:`with_json_fields` struct."""
    return [
        to_long_strict(fields["id"]).alias("event_id"),
        json_string(fields["type"]).alias("event_type"),
        to_utc_timestamp_strict(fields["created_at"]).alias("created_at"),
        to_long_strict(fields["actor_id"]).alias("actor_id"),
        json_string(fields["actor_login"]).alias("actor_login"),
        to_long_strict(fields["repo_id"]).alias("repo_id"),
        json_string(fields["repo_name"]).alias("repo_name"),
        to_long_strict(fields["org_id"]).alias("org_id"),
        json_string(fields["org_login"]).alias("org_login"),
    ]


def parse_events(
    raw: DataFrame,
    payload_col: str = "payload",
    keep: tuple[str, ...] = ("raw_id",),
    with_validity: bool = False,
) -> DataFrame:
    """Flatten each raw JSON event into the nine typed event columns.

    Rows with a NULL payload are dropped.  ``keep`` names raw columns carried
    alongside (the raw record id by default).  Ids must be JSON integers or
    strings holding only a base-10 integer; times must be ISO-8601 dates or
    date-times (UTC unless a zone is given).  A payload that is not one
    complete JSON object gives NULL in all nine columns.  With
    ``with_validity`` the boolean ``is_object`` is returned too.
    """
    cols = list(keep) if payload_col in keep else [*keep, payload_col]
    staged = with_json_fields(drop_null_payloads(raw, payload_col).select(*cols), payload_col)
    f = F.col("_f")
    extra = [f["is_object"].alias("is_object")] if with_validity else []
    return staged.select(*keep, *typed_event_columns(f), *extra)


def rejected_events(raw: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Raw records that cannot become stored events, with the reason.

    ``not_object`` when the payload is not one complete JSON object (empty,
    non-JSON, truncated, an array or ``null``); ``bad_id`` when it is an
    object whose id is missing or not an integer.
    """
    parsed = parse_events(
        raw, payload_col, keep=("raw_id", "source_file", payload_col), with_validity=True
    )
    return with_reject_reason(parsed).where(F.col("reason").isNotNull()).select(
        "raw_id", "source_file", payload_col, "reason"
    )


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for usable rows) to rows from ``parse_events(with_validity=True)``."""
    reason = F.when(~F.col("is_object"), F.lit("not_object")).when(
        F.col("event_id").isNull(), F.lit("bad_id")
    )
    return parsed.withColumn("reason", reason)
