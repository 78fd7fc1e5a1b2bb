"""Budgets, shard sizes and sequences add up exactly."""

import zlib
from collections import Counter, defaultdict
from math import comb

import numpy as np
from pyspark.sql import functions as F

from forgepulse.llm.common import word_count
from forgepulse.llm.mixing import mix_sources, take_words
from forgepulse.llm.packing import cutting_stock, pack_documents, piece_sizes
from forgepulse.llm.sharding import _hypergeometric, communication_matrix, shuffle_to_shards
from forgepulse.llm.tokens import load_encoding, token_ids, vocabulary_path


def test_mix_meets_every_budget_exactly(documents):
    texts = ["one two three"] * 30 + ["a b"] * 50 + ["x y z w"] * 40 + [None, "", " \t"]
    docs = documents(texts, sources=["a"] * 30 + ["b"] * 50 + [None] * 40 + ["c"] * 3)
    rows = mix_sources(docs, word_count(F.col("text"))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.document.source] += r.size
        taken[r.document.source] += r.taken
        target[r.document.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert sizes == {"a": 90, "b": 100, None: 160, "c": 0}
    # weights 5, 2, 1 and 5 for null; a and null reach twice their size at most, the rest goes to b
    level, weight = None, {"a": 5, "b": 2, "c": 1, None: 5}
    want, left = {}, 525.0
    while level is None or any(weight[s] * level > 2 * sizes[s] for s in weight if s not in want):
        if level is not None:
            for s in [s for s in weight if s not in want and weight[s] * level > 2 * sizes[s]]:
                want[s] = 2.0 * sizes[s]
        level = (left - sum(want.values())) / sum(w for s, w in weight.items() if s not in want)
    want |= {s: w * level for s, w in weight.items() if s not in want}
    assert all(abs(target[s] - want[s]) < 1e-6 and taken[s] == round(want[s]) for s in want)
    words = take_words(mix_sources(docs, word_count(F.col("text"))))
    assert words.columns == docs.columns
    assert sum(len(r.text.split()) for r in words.collect()) == sum(taken.values())


def test_mix_of_nothing(documents):
    assert mix_sources(documents([]), word_count(F.col("text"))).collect() == []
    assert [r.taken for r in mix_sources(documents([None, ""]), word_count(F.col("text"))).collect()] == [0, 0]


def test_matrix_adds_up_and_spreads():
    parts = [100, 0, 7, 893]
    matrix = np.array(communication_matrix(parts, 6, seed=3))
    assert matrix.sum(axis=1).tolist() == parts
    assert sorted(matrix.sum(axis=0).tolist()) == [166, 166, 167, 167, 167, 167]
    huge = np.array(communication_matrix([3 * 10**9, 2 * 10**9], 4, seed=1))
    assert huge.sum(axis=1).tolist() == [3 * 10**9, 2 * 10**9] and huge.sum(axis=0).tolist() == [125 * 10**7] * 4


def test_shards_are_even_gapless_and_repeatable(documents):
    docs = documents([f"text {k % 70}" for k in range(200)] + [None, None, ""], ids=[*range(200), None, None, 5])
    rows = shuffle_to_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [29] * 7
    assert all(sorted(s) == list(range(29)) for s in slots.values())
    order = lambda found: sorted((r.shard, r.slot, r.document.text or "") for r in found)
    assert order(rows) == order(shuffle_to_shards(docs.repartition(5), 7).collect())
    assert shuffle_to_shards(documents([]), 7).collect() == []


def test_patterns_hold_exactly_what_is_asked_for():
    demand = np.random.default_rng(1).integers(0, 90, 32)
    demand[:8] += 300  # enough small items to fill every gap
    plan = cutting_stock(demand.tolist())
    assert (sum(copies * np.array(p) for copies, p in plan) == demand).all()
    assert all((np.array(p) * np.arange(1, 33)).sum() <= 32 for _, p in plan)
    least = (demand * np.arange(1, 33)).sum() / 32
    assert sum(copies for copies, _ in plan) <= 1.02 * least + 1
    assert cutting_stock([0] * 8) == []


def test_short_pieces_leave_little_padding():
    sizes = piece_sizes(2048, 16)
    assert sizes[:34] == [*range(1, 33), 34, 36] and sizes[-2:] == [2032, 2048]
    demand = [0] * len(sizes)
    demand[16] = 10_000
    assert sum(copies for copies, _ in cutting_stock(demand, sizes)) == 84  # 120 pieces of 17 ids each


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(5)
    drawn = Counter(_hypergeometric(rng, 4, 6, 5) for _ in range(20_000))
    for k in range(5):
        assert abs(drawn[k] / 20_000 - comb(4, k) * comb(6, 5 - k) / comb(10, 5)) < 0.015
    huge = np.array([_hypergeometric(rng, 10**12, 3 * 10**12, 10**8) for _ in range(2_000)], float)
    assert abs(huge.mean() - 25 * 10**6) < 500 and abs(huge.std() / (10**8 * 3 / 16) ** 0.5 - 1) < 0.08


def test_every_id_lies_in_one_piece(documents):
    texts = ["the quick brown fox " * n for n in range(1, 60)] + [None, "", "", "<|endoftext|> end"]
    rows = pack_documents(documents(texts), length=64).collect()
    encoding, pieces, sequences = load_encoding(vocabulary_path()), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        ids, at = np.append(token_ids(encoding, text), 1).astype("<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert pack_documents(documents([]), length=64).collect() == []
