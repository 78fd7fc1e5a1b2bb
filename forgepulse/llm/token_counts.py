"""Token counts under a unigram vocabulary, computed once per shared word prefix."""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forgepulse.sources.tables import read_table

#: Marks the start of a word in the vocabulary.
START = "▁"

#: A worker forgets counted words beyond this many.
REMEMBERED = 500_000


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a public vocabulary's pieces.

    The file ranks its pieces by frequency without giving it, so a piece's
    probability falls with its rank, as Zipf's law has it.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PrefixTrie:
    """Token counts of words, walked in sorted order.

    Sorted words are a trie in depth-first order: the forward scores along the
    current branch stay on a stack, and a word only adds those below the
    prefix it shares with the one before.  A character outside the vocabulary
    counts one token for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.endings = {piece[i:] for piece in scores for i in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        """Store the count at every word's terminal."""
        scores, endings, branch = self.scores, self.endings, ""
        best, tokens = [0.0], [0]
        for word in sorted(words):
            marked = START + word
            shared = len(os.path.commonprefix((branch, marked)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + self.unknown * size, tokens[end - 1] + size
                for start in range(end - 1, -1, -1):
                    piece = marked[start:end]
                    if piece not in endings:
                        break
                    score = scores.get(piece)
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            branch = marked

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; words already inserted are looked up."""
        if len(self.counts) > REMEMBERED:
            self.counts = {}
        split = [(text or "").split() for text in texts]
        self.insert({word for words in split for word in words}.difference(self.counts))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Tokens of the best segmentation of every word; null and empty texts have none."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = PrefixTrie(scores)
        for batch in batches:
            yield pd.Series(trie.count(batch.tolist()), dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Unigram tokens of every document."""
    path = os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return read_table(spark, folder, "documents").select("doc_id", token_count(F.col("text"), piece_scores(path)).alias("n_tokens"))
