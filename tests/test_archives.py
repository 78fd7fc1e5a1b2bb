"""Reading gzip archives: only whole ones are staged, and broken ones are reported."""

import gzip
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa

from forgepulse.sources.archives import archive_lines, ingest_hourly_archives, read_archives
from forgepulse.streaming.archives import read_staged_bronze, start_archive_ingest

# Invented lines: a carriage return inside a line and at its end, an empty line, no final line feed.
LINES = ['{"id":"1"}', 'a\rb', '{"id":"2"}\r', "", "né"]


def land(folder):
    folder.mkdir(exist_ok=True)
    whole = gzip.compress("\n".join(LINES).encode())
    many = gzip.compress(b"".join(b'{"id":"%d"}\n' % n for n in range(200_000)))
    (folder / "2025-03-01-0.json.gz").write_bytes(whole)
    (folder / "2025-03-01-1.json.gz").write_bytes(many[: len(many) // 2])
    (folder / "2025-03-01-2.json.gz").write_bytes(b"\x00junk!!\x01")
    (folder / "2025-03-01-3.json.gz").write_bytes(b"")
    (folder / "2025-03-01-4.json.gz").write_bytes(gzip.compress(b"one\n") + gzip.compress(b"two\n"))


def test_only_whole_archives_are_staged(spark, tmp_path):
    land(tmp_path / "landing")
    runs = spark.createDataFrame([(h, datetime(2025, 4, 1, h, 5)) for h in range(6)], "run_id long, started_at timestamp")
    bronze, report = ingest_hourly_archives(spark, runs, str(tmp_path / "landing"))
    staged = bronze.collect()
    assert sorted(r.payload for r in staged if r.source_file == "2025-03-01-0.json.gz") == sorted(LINES)
    assert sorted(r.payload for r in staged if r.source_file != "2025-03-01-0.json.gz") == ["one", "two"]
    status = {r.file_name.split("-")[3][0]: r.status for r in report.collect()}
    assert status == {"0": "read", "1": "unreadable", "2": "unreadable", "3": "missing", "4": "read", "5": "missing"}
    assert read_archives(spark, []).collect() == []


def test_the_stream_goes_on_past_broken_archives(spark, tmp_path):
    places = [str(tmp_path / name) for name in ("landing", "bronze", "checkpoint")]
    land(tmp_path / "landing")
    start_archive_ingest(spark, *places).awaitTermination()
    (tmp_path / "landing" / "2025-03-01-5.json.gz").write_bytes(gzip.compress(b"later\n"))
    start_archive_ingest(spark, *places).awaitTermination()
    assert sorted(r.payload for r in read_staged_bronze(spark, places[1]).collect()) == sorted([*LINES, "one", "two", "later"])


def test_long_lines_are_handed_on_in_small_blocks():
    content = gzip.compress(b"".join(b"%04d" % n + b"x" * 4000 + b"\n" for n in range(5000)))
    batch = pa.RecordBatch.from_pydict({"path": ["/landing/2025-03-01-0.json.gz"], "content": [content]})
    # stands in for a DataFrame and runs the task's function on one batch
    files = SimpleNamespace(select=lambda *names: SimpleNamespace(mapInArrow=lambda read, schema: read(iter([batch]))))
    blocks = list(archive_lines(files))
    assert [line[:4] for block in blocks for line in block["line"].to_pylist()] == [f"{n:04d}" for n in range(5000)]
    assert max(block.nbytes for block in blocks) < 2_000_000
