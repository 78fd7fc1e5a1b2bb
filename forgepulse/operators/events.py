"""Keyed operations on parsed events: de-duplication and the anti join against stored ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.schemas import COPY_ORDER


def smallest_copy(df: DataFrame, key: str = "event_id", with_copies: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the smallest copy by the stored columns.

    Copies are compared column by column in the order of ``COPY_ORDER`` with
    NULL below any value and text by code point (UTF-8 byte order), so the
    choice does not depend on row order or on how the input is split.  Copies
    are reduced before the shuffle; event ids are near unique, so no key is hot.
    """
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(F.struct(*COPY_ORDER)).alias("_copy"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    cols = [F.col(key)] + [F.col("_copy")[c].alias(c) for c in COPY_ORDER]
    if with_copies:
        cols.append(F.col("copies"))
    return picked.select(*cols)


def id_ranges(df: DataFrame, key: str = "event_id", buckets: int = 64) -> list[tuple[int, int]]:
    """Closed ranges, at most ``buckets``, that together cover every ``key`` of ``df``.

    The span from the least to the greatest key is cut into equal buckets, and
    each non-empty one contributes its own least and greatest key.  A few late
    events with old ids add a few narrow ranges instead of widening one range
    over all of history.
    """
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return []
    # Doubles, as the span of two 64-bit ids may need 65 bits; rounding only moves a key to the next bucket.
    bucket = F.floor((F.col(key).cast("double") - F.lit(float(lo))) / F.lit((hi - lo) / buckets or 1.0))
    rows = df.where(F.col(key).isNotNull()).groupBy(F.least(bucket, F.lit(buckets - 1))).agg(F.min(key), F.max(key)).collect()
    return sorted((lo, hi) for _, lo, hi in rows)


def new_events(
    parsed: DataFrame,
    stored: DataFrame | None,
    key: str = "event_id",
    ranges: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Parsed rows whose ``key`` is not yet stored (a left anti join).

    A NULL key never matches, so such rows are kept.  ``stored`` may be
    ``None`` when no stored table exists yet: then every row is new.
    ``ranges`` (from :func:`id_ranges`) restricts the stored side to ranges
    that cover ``parsed``, pushed to the Parquet scan as one disjunction; this
    is exact and lets statistics skip files of old ids, so the join does not
    grow with history.  The stored side is never forced to broadcast: it grows
    with the data.
    """
    if stored is None:
        return parsed
    ids = stored.select(key).where(F.col(key).isNotNull())
    if ranges is not None:
        keep = F.lit(False)
        for lo, hi in ranges:
            keep = keep | F.col(key).between(lo, hi)
        ids = ids.where(keep)
    return parsed.join(ids, key, "left_anti").select(*parsed.columns)
