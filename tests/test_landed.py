"""Landed archive objects: staged once, broken ones reported, short ones flagged.

The objects and their lines are made up for the test, broken ones on purpose.
"""

import gzip
from datetime import datetime, timedelta

import pytest

from forgepulse.plans.store import EventStore
from forgepulse.sources.landed import archive_completeness, broken_archives, inspect_objects
from forgepulse.streaming.landed import OBJECTS, broken_objects, read_objects, stage_batch, staged_lines, start_landed_ingest

FULL = b"".join(b'{"id":"%d"}\n' % n for n in range(100))
WHOLE = gzip.compress(FULL)
CONTENTS = [
    ("2025-04-01-0.json.gz", WHOLE[: len(WHOLE) // 2]),
    ("2025-04-01-0.json.gz", gzip.compress(b"a\r\n\n\nb") + gzip.compress(b"c\n")),
    ("2025-04-01-0.json.gz", WHOLE),
    ("2025-04-01-1.json.gz", b""),
    ("2025-04-02-1.json.gz", WHOLE + b"\x00"),
    ("2025-04-03-1.json.gz", b"<html>error</html>"),
    ("2025-04-04-1.json.gz", WHOLE[:-6] + b"\x00" + WHOLE[-5:]),
    ("2025-04-01-2.json.gz", WHOLE),
    ("2025-04-02-2.json.gz", WHOLE),
    ("2025-04-03-2.json.gz", gzip.compress(FULL[: len(FULL) // 3])),
    ("2025-04-04-2.json.gz", gzip.compress(b"")),
    ("2025-04-01-02.json.gz", WHOLE),
    ("2025-02-30-2.json.gz", WHOLE),
    ("2025-04-01-24.json.gz", WHOLE),
    ("latest_data.json", WHOLE),
]


def objects(spark, part=slice(None)):
    start = datetime(2025, 5, 1)
    rows = [(k, f"landing/{k}/{name}", name, start + timedelta(minutes=k), content) for k, (name, content) in enumerate(CONTENTS)]
    return spark.createDataFrame(rows[part], OBJECTS)


def test_broken_objects_and_short_archives_are_reported(spark):
    inspected = inspect_objects(objects(spark))
    found = {r.object_id: (r.fault, r.whole_object_id, r.size_bytes) for r in broken_archives(inspected).collect()}
    expected = {0: ("corrupt", 1), 3: ("empty", None), 4: ("corrupt", None), 5: ("not_gzip", None), 6: ("corrupt", None)}
    assert found == {k: (*v, len(CONTENTS[k][1])) for k, v in expected.items()}
    rows = {r.source_file[:-8]: (r.lines, r.median_lines, r.status) for r in archive_completeness(inspected).collect()}
    assert rows == {
        "2025-04-01-0": (4, 4.0, "complete"),
        "2025-04-01-1": (0, None, "broken"), "2025-04-02-1": (0, None, "broken"),
        "2025-04-03-1": (0, None, "broken"), "2025-04-04-1": (0, None, "broken"),
        "2025-04-01-2": (100, 67.0, "complete"), "2025-04-02-2": (100, 67.0, "complete"),
        "2025-04-03-2": (34, 67.0, "complete"), "2025-04-04-2": (0, 67.0, "short"),
    }


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", range(6))
def test_lines_are_staged_once_whatever_write_the_stream_stops_after(spark, tmp_path, monkeypatch, writes):
    store = EventStore(spark, str(tmp_path / "store"))
    stage_batch(store, objects(spark, slice(0, 2)), 0)
    left = [writes]
    write, commit = store.write, store.commit

    def stop_after(step):
        def run(*args, **how):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            step(*args, **how)

        return run

    monkeypatch.setattr(store, "write", stop_after(write))
    monkeypatch.setattr(store, "commit", stop_after(commit))
    if writes == 5:
        stage_batch(store, objects(spark, slice(2, None)), 1)
    else:
        with pytest.raises(Stopped):
            stage_batch(store, objects(spark, slice(2, None)), 1)
        assert staged_lines(EventStore(spark, store.root)).count() == 4
    again = EventStore(spark, store.root)
    stage_batch(again, objects(spark, slice(2, None)), 1)
    stage_batch(again, objects(spark, slice(2, None)), 1)
    counts = {(r.source_file[:-8], r.object_id): r["count"] for r in staged_lines(again).groupBy("source_file", "object_id").count().collect()}
    assert counts == {("2025-04-01-0", 1): 4, ("2025-04-01-2", 7): 100, ("2025-04-02-2", 8): 100, ("2025-04-03-2", 9): 34}
    assert {r.object_id for r in broken_objects(again).collect()} == {0, 3, 4, 5, 6}


def test_the_stream_stages_each_arrival_once(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for part in (slice(0, 1), slice(1, 3), slice(3, None)):
        objects(spark, part).coalesce(1).write.mode("append").parquet(landing)
        store = EventStore(spark, str(tmp_path / "store"))
        start_landed_ingest(store, read_objects(spark, landing), checkpoint).awaitTermination()
    payloads = [r.payload for r in staged_lines(store).where("source_file = '2025-04-01-0.json.gz'").collect()]
    assert sorted(payloads) == ["", "", "a\r", "bc"]
    assert staged_lines(store).count() == 238
