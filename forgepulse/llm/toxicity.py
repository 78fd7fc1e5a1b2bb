"""Toxicity by compression distance: which of two dictionaries shortens a text's windows."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources.tables import read_table

#: Documents that score this much or more count as toxic.
TOXIC = 0.3

#: Bytes of the ordinary dictionary, and its segment length.
ORDINARY, SEGMENT = 16_384, 48

#: How many telling word starts the toxic dictionary adds to it, tried in training.
STARTS = (16, 32, 64, 256)

#: Bytes saved that may make a window a hit.
LEAST = range(1, 13)

#: Letters in the shortest and longest word start.
SHORTEST, LONGEST = 3, 12

#: A text counts a word start this often at most, so that a long one doesn't speak for all.
REPEATS = 3

#: Least log likelihood ratio that makes a start telling; chance alone gives few starts as much.
TELLING = 8.0

#: Compression level; lower ones miss matches, as they look up only some places of a dictionary.
LEVEL = 16

#: Follows every window: the compressor looks for no match in the last eight bytes.
TAIL = b"01234567"

#: Bytes of a word that its window reaches.
REACH = 12

#: A worker forgets windows it has measured beyond this many.
REMEMBERED = 500_000


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and what turns window lengths into a probability.

    A window is a hit when the toxic dictionary saves at least ``least`` bytes
    over the ordinary one.  ``toxic_rate`` and ``ordinary_rate`` are the shares
    of hits in the two kinds of text; ``slope`` and ``base`` map the evidence
    to log odds.
    """

    toxic: bytes
    ordinary: bytes
    least: int = 1
    toxic_rate: float = 0.5
    ordinary_rate: float = 0.5
    slope: float = 0.0
    base: float = 0.0


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case."""
    return (text or "").lower().encode("utf-8", "replace").split()


def window(word: bytes) -> bytes:
    """A word as all its beginnings, one after the other: `` w wo wor word``.

    This makes a short word long enough to compress, and a start that a
    dictionary knows is one long match, whatever letters follow it.
    """
    return b"".join(b" " + word[:size] for size in range(1, min(len(word), REACH) + 1))


def without_copies(texts: list[str]) -> list[int]:
    """Places of the texts that are no near copy of an earlier one.

    A copy shares half or more of its eight smallest hashes of three words.
    """
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(texts):
        words = words_of(text)
        low = sorted({zlib.crc32(b" ".join(words[k : k + 3])) for k in range(max(1, len(words) - 2))})[:8]
        if 2 * len(seen.intersection(low)) < len(low):
            kept.append(i)
        seen.update(low)
    return kept


def telling_starts(texts: list[str], toxic: list[int]) -> list[bytes]:
    """Word starts that toxic texts use more often than others, the most telling first.

    Inflected and compound words share a start only, so whole words would miss
    most of them.  Of starts that begin alike, the most telling one stays.
    """
    uses: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for text, kind in zip(texts, toxic):
        found: Counter[str] = Counter()
        for word, n in Counter((text or "").lower().split()).items():
            for size in range(SHORTEST, min(LONGEST, len(word)) + 1):
                found[word[:size]] += n
        uses[kind].update({start: min(n, REPEATS) for start, n in found.items()})
    many = max(sum(toxic), 1), max(len(toxic) - sum(toxic), 1)
    starts = [start for start, n in uses[1].items() if n >= REPEATS]
    here, there = (np.array([uses[kind][start] for start in starts], float) for kind in (1, 0))
    ratio = here * np.log(np.maximum(here, 1) / many[0]) + there * np.log(np.maximum(there, 1) / many[1])
    ratio -= (here + there) * np.log(np.maximum(here + there, 1) / sum(many))
    ratio[here / many[0] <= there / many[1]] = 0
    ranked = sorted((-round(r, 6), -len(start), start) for r, start in zip(ratio.tolist(), starts) if r >= TELLING)
    chosen: list[str] = []
    for _, _, start in ranked:
        if len(chosen) < max(STARTS) and not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen.append(start)
    return [start.encode("utf-8", "replace") for start in chosen]


class WindowScorer:
    """Counts hits, compressing each distinct window once."""

    def __init__(self, model: CompressionModel):
        plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (model.toxic, model.ordinary)
        )
        self.saved: dict[bytes, int] = {}

    def savings(self, text: str | None) -> list[int]:
        """Bytes that the toxic dictionary saves over the ordinary one in each window."""
        words, saved = words_of(text), self.saved
        if len(saved) > REMEMBERED:
            saved.clear()
        for word in set(words).difference(saved):
            written = window(word) + TAIL
            saved[word] = len(self.ordinary.compress(written)) - len(self.toxic.compress(written))
        return [saved[word] for word in words]


def _evidence(hits: np.ndarray, total: np.ndarray, toxic_rate: float, ordinary_rate: float) -> np.ndarray:
    """Log likelihood ratio of the hits under the two rates, kept within bounds.

    Without a hit it is the lowest, so that a short or empty text isn't suspect for want of words.
    """
    each = np.log(toxic_rate / ordinary_rate)
    return np.where(hits > 0, np.clip(hits * each - total * (toxic_rate - ordinary_rate), -4, 8), -4)


def _log_odds(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic regression on one feature, by Newton's method with a small ridge."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        step = np.linalg.solve((design.T * (weight * p * (1 - p))) @ design + 1e-3 * np.eye(2), design.T @ (weight * (y - p)) - 1e-3 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def train_model(texts: list[str], toxic: list[int], share: float) -> CompressionModel:
    """Train dictionaries on two thirds of the texts and calibrate on the rest, near copies left out.

    ``share`` is the share of toxic texts among all labels, which the sample
    may not have; the calibration weighs the two kinds to match it.

    The ordinary dictionary has no word with a telling start; the toxic one adds
    these starts to it, so only they can save bytes.  Of the numbers of starts and the byte
    thresholds tried, those with the lowest log loss on the calibrating third
    stay.  With too little text for a dictionary, or no telling start, every
    text gets the share of toxic labels.
    """
    kept = without_copies(texts)
    texts, y = [texts[i] for i in kept], np.array([toxic[i] for i in kept], float)
    share = min(max(share, 1e-3), 1 - 1e-3)
    best, lowest = CompressionModel(b"", b"", base=float(np.log(share / (1 - share)))), np.inf
    fit, rest = [i for i in range(len(y)) if i % 3], [i for i in range(len(y)) if i % 3 == 0]
    if not rest or len(set(y[rest])) < 2:
        return best
    truth = y[rest]
    weight = np.where(truth == 1, share / truth.mean(), (1 - share) / (1 - truth.mean()))
    starts = telling_starts([texts[i] for i in fit], [int(y[i]) for i in fit])
    sample: list[bytes] = []
    for i in fit:
        if not y[i]:
            written = [window(word) for word in words_of(texts[i]) if not word.startswith(tuple(starts))]
            sample += [b"".join(written[k : k + 8]) for k in range(0, len(written), 8)]
    try:
        ordinary = zstandard.train_dictionary(ORDINARY, sample, k=SEGMENT, d=8).as_bytes()
    except zstandard.ZstdError:
        return best
    for many in sorted({min(n, len(starts)) for n in STARTS} - {0}):
        # the most telling come last, where matches are cheapest
        pair = ordinary + b"".join(window(start) for start in reversed(starts[:many])), ordinary
        scorer = WindowScorer(CompressionModel(*pair))
        savings = [np.array(scorer.savings(texts[i])) for i in rest]
        total = np.array([len(s) for s in savings])
        for least in LEAST:
            hits = np.array([(s >= least).sum() for s in savings])
            rates = [(hits[truth == k].sum() + 1) / (total[truth == k].sum() + 2) for k in (1, 0)]
            if rates[0] <= rates[1]:
                continue
            x = _evidence(hits, total, *rates)
            slope, base = _log_odds(x, truth, weight)
            p = np.clip(1 / (1 + np.exp(-(slope * x + base))), 1e-6, 1 - 1e-6)
            loss = -np.mean(weight * (truth * np.log(p) + (1 - truth) * np.log(1 - p)))
            if loss < lowest:
                best, lowest = CompressionModel(*pair, least, *rates, slope, base), loss
    return best


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2000, longest: int = 20_000) -> CompressionModel:
    """Train on at most ``sample`` labelled documents of each kind, of up to ``longest`` characters.

    These two bounds hold the text that reaches the driver; they concern
    training alone.  Labels that are null, or whose document is missing, are
    left out.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = picked[0].union(picked[1]).withColumnRenamed("doc_id", "id")
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    counted = known.agg(F.avg("toxic")).first()[0] or 0.0
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id * 2654435761 % 2**32, r.text))
    return train_model([r.text for r in rows], [r.toxic for r in rows], counted)


def toxicity(text: Column, model: CompressionModel) -> Column:
    """Probability that a whole text is toxic; null and empty texts are scored as having no windows."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = WindowScorer(model) if model.toxic else None
        for batch in batches:
            savings = [scorer.savings(text) if scorer else [] for text in batch]
            hits = np.array([sum(s >= model.least for s in found) for found in savings], float)
            total = np.array([len(found) for found in savings], float)
            odds = model.slope * _evidence(hits, total, model.toxic_rate, model.ordinary_rate) + model.base
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return score(text)


def in_fold(doc_id: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether a document is in the fold that training leaves out."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds == fold


def fit_on_labels(spark: SparkSession, folder: str) -> CompressionModel:
    """A model from the labels outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~in_fold(F.col("doc_id")))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity(F.col("text"), fit_on_labels(spark, folder)).alias("score"))
    return scored.select("doc_id", F.coalesce(in_fold(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
