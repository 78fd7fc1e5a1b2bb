"""Documents whose sets of word runs overlap almost entirely, by a grouped prefix join.

Two such sets must share one of their rarest members, so only those are
compared.  Documents that have the same rare members and size form one group.
Where many sets share a member, all are first compared with a few of them, and
then with the one that most were linked to; this joins most near copies.  The
pairs left are filtered and verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from forgepulse.llm.common import materialize
from forgepulse.operators.components import connected_components
from forgepulse.sources.tables import read_table

#: The hash space in parts: a set's order goes by part, and within one by rarity.
PARTS = 4

#: Sets that all others with a common member are compared with before all pairs left are.
HUBS = 16

#: 64-bit numbers in a set's sketch.
SKETCH = 8

#: Words whose hashes a task remembers.
REMEMBERED = 1_000_000


class WordHashes(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words, A-Z in lower case.

    Fewer words are one run, no words an empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = np.full(max(len(each) - length + 1, min(len(each), 1)), min(len(each), length), np.uint64)
    for i in range(min(len(each), length)):
        runs = (runs ^ each[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * np.uint64(0xBF58476D1CE4E5B9))


def _prefix(n: Column | int, percent: int, larger: bool) -> Column | int:
    """How many first members hold a common one with a similar set that is no larger (or no smaller)."""
    part, whole = (percent, 100) if larger else (2 * percent, 100 + percent)
    needed = part * n + whole - 1
    return n - (needed // whole if isinstance(n, int) else F.call_function("div", needed, F.lit(whole))) + 1


def sketch(members: np.ndarray) -> np.ndarray:
    """A bit per place in 512, set if an odd number of hashes falls there.

    Every member that only one of two sets has flips one bit, so the sets
    differ by at least as many members as their sketches by bits.
    """
    odd = np.bincount((members & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(texts: DataFrame, length: int, percent: int | None = None) -> DataFrame:
    """(doc_id, text_key, set_key, n, sketch, through, members) for every row with doc_id, text_key and text.

    ``set_key`` is equal for equal sets.  Without ``percent``, ``members`` is
    the whole set.  With it, only the parts of the hash space that hold the
    set's prefix are given; ``through[p]`` counts members up to part ``p``.
    """
    names = "doc_id long, text_key long, set_key binary, n long, sketch array<long>, through array<int>, members array<long>"
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        borders = np.array([(p + 1) * 2**64 // PARTS - 1 for p in range(PARTS)], np.uint64)
        for batch in batches:
            keys, sizes, sketches, through, members = [], [], [], [], []
            for text in batch["text"].to_pylist():
                whole = shingle_set(text, length, hashes)
                ends = np.searchsorted(whole, borders, "right")
                if percent is not None and len(whole):
                    ends = ends[: int(np.searchsorted(ends, _prefix(len(whole), percent, True))) + 1]
                keys.append(xxh3_128_digest(whole.tobytes()))
                sizes.append(len(whole))
                sketches.append(sketch(whole))
                through.append(ends.astype(np.int32))
                members.append(whole[: ends[-1]].view(np.int64))
            columns = [batch["doc_id"], batch["text_key"], keys, sizes, sketches, through, members]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], [n.split()[0] for n in names.split(", ")]
            )

    return texts.select("doc_id", "text_key", "text").mapInArrow(cut, names)


def shared_prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, n, member, place): the members in each set's prefix that other sets have too.

    A set is ordered by part of the hash space, then by how many sets have the
    member, so those that no other set has come first and need no row.
    ``place`` counts them all.  Members of a very common passage spread over 64
    slices while they are counted.
    """
    each = nodes.select("node", "n", "through", F.explode("members").alias("member")).withColumns(
        {"part": F.shiftrightunsigned("member", 62).cast("int"), "slice": F.col("node").bitwiseAND(F.lit(63)).cast("int")}
    )
    has = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slice")))
    counted = each.groupBy("member").agg(F.count("*").alias("sets"), has.alias("slices")).where("sets > 1")
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("slices", i) == 1)
    shared = each.join(counted.select("member", "sets", F.explode(held).alias("slice")), ["member", "slice"])
    from_last = F.row_number().over(Window.partitionBy("node", "part").orderBy(F.desc("sets"), F.desc("member")))
    placed = shared.withColumn("place", F.get("through", F.col("part")) - from_last)
    return placed.where(F.col("place") < _prefix(F.col("n"), percent, True)).select("node", "n", "member", "place")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose whole sets overlap by ``percent`` of their union."""
    left = sets.select(F.col("node").alias("src"), F.col("members").alias("a"))
    right = sets.select(F.col("node").alias("dst"), F.col("members").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    met = pairs.join(left, "src").join(right, "dst").select("src", "dst", both.alias("both"), (F.size("a") + F.size("b")).alias("sizes"))
    return met.where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("src", "dst")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of rows ``a`` and ``b`` leave room for an overlap of ``percent``."""
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(SKETCH)])
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def first_hubs(prefixes: DataFrame) -> DataFrame:
    """(member, hub): for each member that more than ``HUBS`` sets have, about that many of them.

    They are the same for members that the same sets have.
    """
    slot = F.pmod(F.xxhash64("node"), F.lit(HUBS))
    picked = F.array_compact(F.array(*[F.min(F.when(slot == i, F.col("node"))) for i in range(HUBS)]))
    often = prefixes.select("node", F.inline("prefix")).groupBy("member").agg(F.count("*").alias("sets"), picked.alias("hubs"))
    return often.where(F.col("sets") > HUBS).select("member", F.explode("hubs").alias("hub"))


def linked_hubs(prefixes: DataFrame, hubs: DataFrame, links: DataFrame) -> DataFrame:
    """(member, hub): of the other sets that have a member, the one linked to most of the first ``hubs``.

    Among near copies that is the text which the others vary.
    """
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).groupBy("node").count()
    others = ends.join(hubs.select(F.col("hub").alias("node")), "node", "left_anti")
    posts = others.join(prefixes.select("node", "prefix"), "node").select("node", "count", F.inline("prefix"))
    return posts.groupBy("member").agg(F.max_by("node", F.struct("count", "node")).alias("hub"))


def hub_pairs(posts: DataFrame, hubs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Every set with the hubs of its rare members, if they may be similar and are not joined yet.

    The pairs grow with the rows, not with the square of a group's size.
    """
    met = posts.join(hubs, "member").select("group", "hub").distinct()
    sides = met.join(members.alias("a"), "group").join(members.alias("b"), F.col("hub") == F.col("b.node"))
    pairs = sides.where((F.col("a.component") != F.col("b.component")) & _may_be_similar("a", "b", percent))
    return pairs.select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()


def remaining_pairs(posts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """All pairs that may be similar and are not joined yet.

    Groups are expanded.  Of any two sets in different components, at least one
    lies outside the most frequent component of a shared member, so only those
    are paired with the others.  A pair must pass the filters on size, on the
    overlap still possible after the shared member, and on sketches.
    """
    rows = posts.drop("n").join(members, "group").drop("group")
    counts = rows.groupBy("member", "component").agg(F.count("*").alias("rows"))
    main = counts.groupBy("member").agg(F.max_by("component", F.struct("rows", "component")).alias("main"))
    outside = rows.join(main, "member").where("component <> main").drop("main")
    a, b = outside.alias("a"), rows.alias("b")
    low, high = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    place = F.when(F.struct("a.n", "a.node") <= F.struct("b.n", "b.node"), F.col("a.place")).otherwise(F.col("b.place"))
    left = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    possible = (
        (F.col("a.component") != F.col("b.component"))
        & (100 * low >= percent * high)
        & (place < _prefix(low, percent, False))
        & (left * (100 + percent) >= percent * (low + high))
        & _may_be_similar("a", "b", percent)
    )
    met = a.join(b, (F.col("a.member") == F.col("b.member")) & possible)
    return met.select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()


def similar_documents(docs: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of ``length``-word runs overlap by ``percent`` of their union.

    Returns (doc_id, n_shingles, component_id) for every row of ``docs``
    (doc_id and text): the size of its set and the smallest doc_id that links
    lead to, its own included.  No pair is missed.  Equal sets are compared
    once.  Null texts and texts without words have no set and no links;
    repeated rows each come back; a null doc_id is never a component's smallest
    unless all are null; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    rows = materialize(shingle_sets(texts, length, percent), "join-sets")
    kept = F.min_by(F.struct("text_key", "sketch", "through", "members"), "text_key").alias("kept")
    equal = rows.where("n > 0").groupBy("set_key", "n").agg(F.min("doc_id").alias("first"), kept)
    nodes = equal.select("set_key", "n", "first", "kept.*").withColumn("node", F.monotonically_increasing_id())
    nodes = materialize(nodes, "join-nodes")
    prefixes = shared_prefixes(nodes, percent).groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("place", "member"))).alias("prefix"))
    prefixes = materialize(prefixes, "join-prefixes")
    groups = materialize(prefixes.groupBy("n", "prefix").agg(F.min("node").alias("group")), "join-groups")
    bits = [F.get("sketch", F.lit(i)).alias(f"bits{i}") for i in range(SKETCH)]
    sketches = nodes.select("node", *bits)
    members = materialize(prefixes.join(groups, ["n", "prefix"]).join(sketches, "node").select("node", "group", "n", *sketches.columns[1:]), "join-members")
    posts = groups.select("group", "n", F.inline("prefix")).select("group", "n", "member", F.col("place").cast("long"))

    wanted = nodes.join(members, "node", "left_semi").select("node", "set_key", "text_key")
    whole = shingle_sets(texts.join(wanted, "text_key", "left_semi"), length).dropDuplicates(["set_key"])
    sets = materialize(whole.join(wanted.drop("text_key"), "set_key").select("node", "members"), "join-whole-sets")

    hubs = materialize(first_hubs(prefixes), "join-hubs")
    links, joined = [], members.withColumn("component", F.col("node"))
    for step in range(3):
        if step < 2:
            pairs = hub_pairs(posts, linked_hubs(prefixes, hubs, links[0]) if links else hubs, joined, percent)
        else:
            pairs = remaining_pairs(posts, joined, percent)
        links.append(materialize(similar_pairs(pairs, sets, percent), "join-links"))
        components = materialize(connected_components(reduce(DataFrame.union, links)), "join-components")
        joined = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    linked = nodes.select("node", "set_key", "first").join(components, "node", "left")
    label = F.coalesce("component", "node")
    smallest = linked.groupBy(label.alias("label")).agg(F.min("first").alias("component_id"))
    labels = linked.withColumn("label", label).join(smallest, "label").select("set_key", "component_id")
    alone = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(labels, "set_key", "left").select("doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their runs of three words, directly or through others."""
    return similar_documents(read_table(spark, folder, "documents"))
