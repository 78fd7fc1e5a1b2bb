"""Keyed operations on parsed events."""

from forgepulse.operators.events import id_ranges, new_events, smallest_copy
from forgepulse.schemas import SILVER_SCHEMA


def ids_frame(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "event_id bigint")


def covered(ranges, i):
    return any(lo <= i <= hi for lo, hi in ranges)


def test_ranges_cover_every_id_and_skip_gaps(spark):
    ids = [5, 7, 1 << 21, (1 << 21) + 3, 10 * (1 << 20), None, -4]
    ranges = id_ranges(ids_frame(spark, ids))
    assert ranges == [(-4, 7), (1 << 21, (1 << 21) + 3), (10 * (1 << 20), 10 * (1 << 20))]


def test_ranges_are_bounded_for_any_ids(spark):
    ids = [k * (1 << 40) for k in range(500)]
    ranges = id_ranges(ids_frame(spark, ids), buckets=8)
    assert len(ranges) == 8 and all(covered(ranges, i) for i in ids)
    assert id_ranges(ids_frame(spark, [3, 3])) == [(3, 3)]
    assert id_ranges(ids_frame(spark, [None])) == []


def test_anti_join_with_ranges_equals_plain_anti_join(spark):
    # Made-up rows: ids 1..6 parsed, ids 2, 4 and 1000000 already stored.
    parsed = spark.createDataFrame(
        [(i, "PushEvent", None, 1, "a", 1, "r", None, None) for i in [1, 2, 3, 4, 5, 6, 6]] +
        [(None, "PushEvent", None, 1, "a", 1, "r", None, None)],
        SILVER_SCHEMA,
    )
    stored = spark.createDataFrame(
        [(i, None, None, None, None, None, None, None, None) for i in [2, 4, 1_000_000, None]], SILVER_SCHEMA
    )
    candidates = smallest_copy(parsed)
    fast = new_events(candidates, stored, ranges=id_ranges(candidates))
    plain = new_events(candidates, stored)
    assert sorted(r[0] for r in fast.collect()) == sorted(r[0] for r in plain.collect()) == [1, 3, 5, 6]


def test_ranges_hold_for_ids_at_both_ends_of_64_bits(spark):
    ids = [-(1 << 63), -5, 7, (1 << 63) - 1]
    ranges = id_ranges(ids_frame(spark, ids))
    assert all(covered(ranges, i) for i in ids) and not covered(ranges, 1 << 62)
