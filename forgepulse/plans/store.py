"""Folder-backed stored tables with replay-safe batch and snapshot commits.

Plain Parquet has no transactions and cannot be overwritten while it is
read, so each write goes to its own folder and becomes visible only through
a commit record written after it:

``silver/batch_id=<n>``
    events appended by load ``n``; a replay of load ``n`` overwrites it.
``rejects/batch_id=<n>``, ``staging/batch_id=<n>``
    the rejected raw records and the parsed rows of load ``n``.
``compacted/version=<v>``
    stored events rewritten with one row per event id, bucketed by it, in place
    of the base table and all loads up to the one its commit covers.
``rewritten/version=<w>``, ``rewritten_loads/version=<w>``
    the events of all loads that withdrawals up to ``w`` changed, and which loads these are.
``<area>/<table>/snapshot=<r>``
    gold table ``table`` as written by refresh run ``r``.
``commits/segment=<s>/kind=<kind>/id=<n>``
    one row per finished unit of work (``rows``, ``covers``, ``version``, ``buckets``, ``base``, ``withdrawals``).
    Units of a kind finish in order, so the last one tells which are there.  A
    full segment is followed by one that starts with the last record of each
    kind, and only the newest segment is ever read.

Readers only see committed batches and snapshots, so a job stopped after
any write and then rerun produces the same folders as one uninterrupted
run.  One writer at a time is assumed.  The store's root must be on storage
every executor can reach (see :func:`forgepulse.session.new_work_dir`).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from hashlib import md5
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.operators.events import smallest_copy
from forgepulse.schemas import SILVER_COLUMNS, SILVER_SCHEMA

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("covers", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("buckets", T.LongType()),
        T.StructField("base", T.LongType()),
        T.StructField("withdrawals", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
    ]
)

#: Records that a segment of the commit log takes before the next one starts.
SEGMENT_RECORDS = 1000


@dataclass(frozen=True, order=True)
class Commit:
    id: int
    rows: int | None
    covers: int | None
    version: int | None = None
    buckets: int | None = None
    base: int | None = None
    withdrawals: int | None = None


class EventStore:
    """Stored events (an optional read-only base table plus committed load
    batches) and gold snapshots under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, base_silver: DataFrame | None = None, fresh: bool = False
    ):
        """Open the store at ``root``; ``fresh`` declares a new, empty root (nothing to read)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_silver = base_silver
        self._commits: dict[str, list[Commit]] | None = {} if fresh else None
        self._rewritten: dict[int, list[int]] = {0: []}
        self._segment = 0
        self._log_lock = RLock()

    # -- commit records -------------------------------------------------
    def _load_commits(self) -> dict[str, list[Commit]]:
        """Read the log's newest segment once; later commits by this writer update it in memory.

        When an existing store is opened, its log folder is created first (the
        ``store`` record is the same on every open), so reading never fails.
        """
        with self._log_lock:
            if self._commits is None:
                path, files = self._files()
                log = path(f"{self.root}/commits")
                names = [f.getPath().getName() for f in files.listStatus(log)] if files.exists(log) else []
                self._segment = max((int(name.split("=")[1]) for name in names if name.startswith("segment=")), default=0)
                self._write_commit("store", Commit(0, None, None), None)
                records = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._segment_path(self._segment))
                found: dict[str, list[Commit]] = {}
                for r in records.select("kind", "id", "rows", "covers", "version", "buckets", "base", "withdrawals").collect():
                    found.setdefault(r["kind"], []).append(Commit(*r[1:]))
                self._commits = found
            return self._commits

    def _files(self):
        """Hadoop's path class and the file system that holds the store."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return path, path(self.root).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _segment_path(self, segment: int) -> str:
        return f"{self.root}/commits/segment={segment}"

    def commits(self, kind: str) -> list[Commit]:
        """Committed units of ``kind`` in id order, those before the newest segment of the log left out but for the last."""
        return sorted(self._load_commits().get(kind, []), key=lambda c: c.id)

    def last_id(self, kind: str) -> int:
        """The last committed unit of ``kind``, -1 if there is none; all before it are committed too."""
        done = self.commits(kind)
        return done[-1].id if done else -1

    def _write_commit(self, kind: str, done: Commit, stamp: datetime | None) -> None:
        record = self.spark.createDataFrame(
            [(done.rows, done.covers, done.version, done.buckets, done.base, done.withdrawals, stamp)],
            "rows bigint, covers bigint, version bigint, buckets bigint, base bigint, withdrawals bigint, committed_at timestamp",
        )
        record.coalesce(1).write.mode("overwrite").parquet(f"{self._segment_path(self._segment)}/kind={kind}/id={done.id}")

    def _start_segment(self, log: dict[str, list[Commit]]) -> None:
        """Begin the next segment with the last record of each kind; it is moved into place whole."""
        last = {kind: max(records, key=lambda c: c.id) for kind, records in log.items() if records}
        rows = [(kind, c.id, c.rows, c.covers, c.version, c.buckets, c.base, c.withdrawals) for kind, c in last.items()]
        folded = self.spark.createDataFrame(rows, "kind string, id long, rows long, covers long, version long, buckets long, base long, withdrawals long")
        self._publish(folded.coalesce(1), f"{self.root}/commits_aside/segment={self._segment + 1}", self._segment_path(self._segment + 1), ["kind", "id"])
        self._segment += 1
        log.clear()
        log.update({kind: [c] for kind, c in last.items()})

    def commit(self, kind: str, unit: int, rows: int | None = None, covers: int | None = None, version: int | None = None,
               buckets: int | None = None, base: int | None = None, withdrawals: int | None = None,
               stamp: datetime | None = None) -> None:
        """Record that unit ``unit`` of ``kind`` is complete (written after its data)."""
        with self._log_lock:
            log = self._load_commits()
            if sum(map(len, log.values())) >= SEGMENT_RECORDS + len(log):
                self._start_segment(log)
            record = Commit(unit, rows, covers, version, buckets, base, withdrawals)
            self._write_commit(kind, record, stamp)
            log[kind] = [c for c in log.get(kind, []) if c.id != unit] + [record]

    def next_id(self, kind: str) -> int:
        done = self.commits(kind)
        return (done[-1].id + 1) if done else 1

    # -- partitions -----------------------------------------------------
    def path(self, area: str, unit: int, key: str = "batch_id") -> str:
        return f"{self.root}/{area}/{key}={unit}"

    def write(self, df: DataFrame, area: str, unit: int, key: str = "batch_id") -> None:
        """Write ``df`` as unit ``unit`` of ``area``, replacing an earlier attempt."""
        df.write.mode("overwrite").parquet(self.path(area, unit, key))

    def publish(self, df: DataFrame, area: str, unit: int) -> None:
        """Write ``df`` as unit ``unit`` of ``area`` once and for all.

        The files are written aside, and the finished folder is renamed into
        place, so a stream that reads ``area`` sees all of a unit or nothing.  A
        unit that is in place already stays as it is: rewriting it under new
        file names would make that stream count it again.  The rename is one
        step on HDFS and local disks; on object stores it needs a file system
        that renames folders atomically.
        """
        self._publish(df, self.path(f"{area}_aside", unit), self.path(area, unit))

    def _publish(self, df: DataFrame, aside: str, place: str, by: list[str] | None = None) -> None:
        path, files = self._files()
        target = path(place)
        if files.exists(target):
            return
        df.write.mode("overwrite").parquet(aside, partitionBy=by)
        files.mkdirs(target.getParent())
        if not files.rename(path(aside), target):
            raise OSError(f"could not move {aside} to {place}")

    def read(self, area: str, unit: int, schema: T.StructType | None = None,
             key: str = "batch_id") -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(area, unit, key))

    # -- stored events --------------------------------------------------
    def silver_exists(self) -> bool:
        return self.base_silver is not None or bool(self.commits("silver"))

    def create_silver(self) -> None:
        """Create the typed, empty stored events table (batch 0)."""
        if self.silver_exists():
            return
        empty = self.spark.createDataFrame([], SILVER_SCHEMA)
        self.write(empty, "silver", 0)
        self.commit("silver", 0, rows=0)

    def silver_batches(self, after: int = -1, upto: int | None = None) -> DataFrame:
        """Events of committed loads with ``after < batch_id <= upto``.

        An uncommitted attempt comes after the last committed load, so it is
        never read; the ids prune the partition folders at planning time.
        """
        return self.loaded_events(after, upto).select(*SILVER_COLUMNS)

    def loaded_events(self, after: int = -1, upto: int | None = None) -> DataFrame:
        """Like :meth:`silver_batches`, with the ``batch_id`` of each event's load."""
        last = self.last_id("silver") if upto is None else min(upto, self.last_id("silver"))
        schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
        if last <= after:
            return self.spark.createDataFrame([], schema)
        wanted = F.col("batch_id").between(after + 1, last)
        batches = self.spark.read.schema(schema).parquet(f"{self.root}/silver").where(wanted)
        changed = self.rewritten_loads()
        if not changed:
            return batches
        rewritten = self.read("rewritten", self.withdrawals(), schema, key="version").where(wanted)
        return batches.where(~F.col("batch_id").isin(changed)).unionByName(rewritten)

    # -- withdrawn archives ---------------------------------------------
    def withdrawn_days(self) -> dict[str, int]:
        """The days whose archives were withdrawn, each with the number of its withdrawal."""
        return {kind.removeprefix("withdrawn_"): records[-1].id for kind, records in self._load_commits().items() if kind.startswith("withdrawn_")}

    def withdrawals(self) -> int:
        """How many days were withdrawn."""
        return max(self.withdrawn_days().values(), default=0)

    def rewritten_loads(self) -> list[int]:
        """The loads that withdrawals changed."""
        version = self.withdrawals()
        if version not in self._rewritten:
            self._rewritten[version] = [r[0] for r in self.read("rewritten_loads", version, key="version").collect()]
        return self._rewritten[version]

    def is_withdrawn(self, source_file: str = "source_file") -> Column:
        """Whether a record's archive is of a withdrawn day; such records are never loaded again."""
        gone = F.lit(False)
        for day in self.withdrawn_days():
            gone = gone | F.coalesce(F.startswith(F.col(source_file), F.lit(f"{day}-")), F.lit(False))
        return gone

    def silver(self, before: int | None = None) -> DataFrame:
        """All stored events (before load ``before``)."""
        return reduce(DataFrame.unionByName, self.silver_parts(before))

    def silver_parts(self, before: int | None = None) -> list[DataFrame]:
        """All stored events (before load ``before``) in two parts: the latest compacted
        copy, or else the base table, and the loads committed since.

        The copy is read as a table bucketed by ``event_id``.  Joined on its own
        it stays where it is; a union with the loads would move it.
        """
        upto = None if before is None else before - 1
        copies = [c for c in self._copies() if upto is None or c.covers <= upto]
        if copies:
            return [self._bucketed(copies[-1]), self.silver_batches(after=copies[-1].covers, upto=upto)]
        batches = self.silver_batches(upto=upto)
        return [batches] if self.base_silver is None else [self.base_silver.select(*SILVER_COLUMNS), batches]

    def _copy_table(self, version: int) -> str:
        """Name of a compacted copy in the session's catalog; its files lie in the store."""
        return f"stored_events_{md5(self.root.encode()).hexdigest()}_{version}"

    def _bucketed(self, copy: Commit) -> DataFrame:
        """A compacted copy, declared anew where another session wrote it."""
        name, path = self._copy_table(copy.id), self.path("compacted", copy.id, "version")
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields)
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet "
                f"CLUSTERED BY (event_id) SORTED BY (event_id) INTO {copy.buckets} BUCKETS LOCATION '{location}'"
            )
        return self.spark.table(name)

    def _copies(self) -> list[Commit]:
        """Compacted copies; those from before the last withdrawal still hold its events and are out of use."""
        return [c for c in self.commits("compacted") if (c.withdrawals or 0) == self.withdrawals()]

    def compacted_version(self) -> int:
        """The version of the compacted copy in use, 0 without one."""
        copies = self._copies()
        return copies[-1].id if copies else 0

    def compact(self) -> DataFrame:
        """Replace the stored events by a copy with one row per event id; returns the copy.

        Rows without an id are dropped.  A bucket for each shuffle partition
        holds the ids of one hash, in order: a load joins its batch to the
        buckets without moving them, and skips the row groups of ids that the
        batch cannot match.  Readers turn to the copy once its commit record,
        written last, is there; a stop before that leaves the stored events as
        they were.
        """
        loads, version = self.commits("silver"), self.next_id("compacted")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        copy = smallest_copy(self.silver()).select(*SILVER_COLUMNS)
        (
            copy.write.mode("overwrite")
            .bucketBy(buckets, "event_id")
            .sortBy("event_id")
            .option("path", self.path("compacted", version, "version"))
            .saveAsTable(self._copy_table(version))
        )
        self.commit("compacted", version, covers=loads[-1].id if loads else 0, buckets=buckets, withdrawals=self.withdrawals())
        return self._bucketed(self.commits("compacted")[-1])

    # -- gold snapshots -------------------------------------------------
    def latest_snapshot(self, area: str, table: str, schema: T.StructType) -> DataFrame | None:
        """The table as written by the latest committed run of ``area``, if any."""
        done = self.commits(area)
        if not done:
            return None
        return self.read(f"{area}/{table}", done[-1].id, schema, key="snapshot")
