"""Mine phrases of words that go together, counting only what may be frequent.

A phrase can't be more frequent than its parts.  A sample of the documents
proposes frequent words and phrases.  A pass over all documents counts these,
and by their hashes also their negative border: everything else whose parts
were all proposed.  What turns out to be frequent there was missed by the
sample; further passes count it and what follows from it, until nothing does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgepulse.llm.common import materialize
from forgepulse.sources.tables import read_table

#: Bits of the table of proposed phrases that every task gets, whatever the input; if it fills up, more is counted.
TABLE_BITS = 26

#: Words counted together within a task.
BLOCK = 1 << 20

#: A byte that no UTF-8 text contains stands for the end of a piece.
END = b"\xff"
_BYTES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")


def split_words(text: bytes) -> list[bytes]:
    """Words, A-Z in lower case, with ``END`` between pieces."""
    return text.lower().translate(_BYTES).replace(END, b" " + END + b" ").split()


class _Block(dict):
    """The words of some texts of one language, as numbers in the order they first come; ``END`` is 0."""

    def __init__(self, lang: str) -> None:
        super().__init__({END: 0})
        self.lang, self.texts, self.size, self.words = lang, [], 0, 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def add(self, text: bytes) -> None:
        words = split_words(text)
        numbers = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        self.texts += [numbers, np.zeros(1, np.int32)]
        self.size += len(words) + 1
        self.words += int(np.count_nonzero(numbers))


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _distinct(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of the different runs of ``length`` words that begin at ``at``."""
    same = np.zeros(len(at), np.int64)
    for i in range(length):
        _, first, same, n = np.unique((same << 32) | words[at + i], return_index=True, return_inverse=True, return_counts=True)
    return at[first], n


def count_block(block: _Block, most: int, table: np.ndarray | None, before: np.ndarray | None) -> Iterator[tuple[np.ndarray, list[bytes] | None, np.ndarray]]:
    """(hashes, phrases, counts) of phrases of up to ``most`` words that are due in this pass.

    Due are phrases that ``table`` holds, and without their text those that it
    lacks but whose parts it holds; not those that the pass with the table
    ``before`` has counted likewise.  Without a table, all are due as hashes.
    Half a hash is enough: where two meet, the next pass counts both.
    """
    words, names = np.concatenate(block.texts).astype(np.int64), list(block)
    seed = xxh64_intdigest(block.lang)
    single = np.array([xxh64_intdigest(name, seed) for name in names], np.uint64)[words]
    hashes, fits = single, words > 0
    fitted = fits if before is not None else np.zeros(len(words), bool)
    for length in range(1, most + 1):
        if length > 1:
            reach = len(words) - length + 1
            if reach <= 0:
                return
            fits = held[:reach] & held[1 : reach + 1] & (words[length - 1 :] > 0)
            fitted = was_held[:reach] & was_held[1 : reach + 1] & fits
            hashes = (hashes[:reach] ^ single[length - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
        known = np.zeros(len(fits), bool) if table is None else fits & _held(table, hashes)
        was_known = np.zeros(len(fits), bool) if before is None else fitted & _held(before, hashes)
        border = np.unique(hashes[fits & ~known & ~fitted] >> np.uint64(32), return_counts=True)
        yield border[0] << np.uint64(32), None, border[1]
        starts, n = _distinct(words, np.flatnonzero(known & ~was_known), length)
        parts = [[names[w] for w in words[starts + i]] for i in range(length)]
        yield np.zeros(len(n), np.uint64), list(map(b" ".join, zip(*parts))), n
        held, was_held = (fits, fitted) if table is None else (known, was_known)


def count_phrases(docs: DataFrame, most: int, table: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """(hash, lang, phrase, n) of the phrases due in this pass, see :func:`count_block`.

    Those counted by hash alone have neither lang nor phrase.  The phrase of no
    words counts all words of a language.
    """
    tables = docs.sparkSession.sparkContext.broadcast((table, before))
    schema = pa.schema([("hash", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def rows(block: _Block) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((0, block.lang, "", block.words), schema.types)], schema=schema)
        for hashes, phrases, n in count_block(block, most, *tables.value):
            texts = pa.nulls(len(n), pa.string()) if phrases is None else pa.array(phrases, pa.binary()).cast(pa.string())
            lang = pa.array([None if phrases is None else block.lang], pa.string()).take(pa.array(np.zeros(len(n), np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), lang, texts, pa.array(n, pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, _Block] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                block = blocks.setdefault(lang, _Block(lang))
                block.add(text.as_py())
                if block.size >= BLOCK:
                    yield from rows(blocks.pop(lang))
        for block in blocks.values():
            yield from rows(block)

    partial = docs.select("lang", "text").mapInArrow(count, "hash long, lang string, phrase string, n long")
    return partial.groupBy("hash", "lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_table(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase, in an array of fixed size."""
    slot = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    rows = phrases.groupBy(F.shiftrightunsigned(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, most: int, least: int, sample: float) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``most`` words found ``least`` times; the empty phrase counts all words."""
    drawn = docs.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < int(sample * (1 << 20)))
    table, before, passes = phrase_table(count_phrases(drawn, most).where(F.col("n") >= max(2, int(least * sample)))), None, []
    while True:
        counts = count_phrases(docs, most, table, before).where((F.col("n") >= least) | (F.col("phrase") == ""))
        passes.append(materialize(counts, "phrase-counts"))
        missed = phrase_table(passes[-1].where("phrase IS NULL"))
        if not missed.any():
            totals = passes[0].where("phrase = ''")
            return reduce(DataFrame.union, [totals, *(p.where("phrase <> ''") for p in passes)]).select("lang", "phrase", "n")
        table, before = table | missed, table


def phrase_scores(counts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of all phrases: how much oftener the parts meet than apart.

    The score is ``floor(1000000 a a / (l r))`` for the cut in two where it is
    lowest, in exact decimals.
    """
    frequent = counts.where((F.col("n") >= least) & (F.col("phrase") != "")).withColumn("words", F.size(F.split("phrase", " ")))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut)
    first = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k"))
    rest = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k") - F.col("words"))
    part = frequent.select("lang", F.col("phrase").alias("part"), "n")
    both = (
        cuts.withColumns({"first": first, "rest": rest})
        .join(part.toDF("lang", "first", "l"), ["lang", "first"])
        .join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    )
    a, l, r = (F.col(name).cast("decimal(16,0)") for name in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    return both.groupBy("lang", "phrase", "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "lowest.l", "lowest.r", "lowest.score")


def phrase_collocations(
    docs: DataFrame, most: int = 3, least: int = 10, covered: int = 50, top: int = 2000, sample: float = 1 / 16
) -> DataFrame:
    """The phrases of two to ``most`` words that go together best, for each language.

    ``docs`` has text and lang (null: ``und``).  Texts are cut at
    ``. , ; : ! ?`` and line ends, and phrases lie within a piece.  One that is
    found ``least`` times is a candidate; one of whose occurrences ``covered``
    per cent or more lie in a longer candidate gives way to it.  Returns lang, rank, phrase,
    a, l, r (occurrences of the phrase and of its two parts), n (all words of
    the language) and score for the first ``top`` by score, then a, then phrase.

    ``sample`` is the share of documents that proposes what to count; it
    changes the work, never the result.  Null and empty texts have no words;
    repeated rows count each; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(texts, most, least, sample)
    scored = materialize(phrase_scores(counts, least), "phrase-scores")
    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")),
        )
    )
    longer = scored.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    most_in = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(most_in, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language of the documents."""
    return phrase_collocations(read_table(spark, folder, "documents"))
