"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest

from forgepulse.llm import similarity_join
from forgepulse.llm.similarity_join import similar_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_groups(texts, ids, length, percent):
    """(doc_id, size of its set, smallest doc_id reachable), from all pairs of sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    lowest = {}
    for i, doc_id in enumerate(ids):
        lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), lowest[find(i)]) for i, doc_id in enumerate(ids))


def edited(words, edits, pick):
    out = list(words)
    for _ in range(edits):
        out[pick.randrange(len(out))] = f"x{pick.randrange(10**6)}"
    return " ".join(out)


def found(docs, **how):
    return sorted(tuple(r) for r in similar_documents(docs, **how).select("doc_id", "n_shingles", "component_id").collect())


@pytest.mark.parametrize("length,percent", [(3, 90), (2, 60)])
def test_join_equals_all_pairs(documents, length, percent):
    pick = random.Random(length)
    vocabulary = [f"w{i}" for i in range(500)]
    common = [pick.choice(vocabulary) for _ in range(60)]
    texts = [None, "", " \t\n", "One two", "one TWO", "one", "Ähre ähre", "a b c", "a b c a b c", "a b c d"]
    for family in range(12):
        base = common[: 5 * family] + [pick.choice(vocabulary) for _ in range(pick.choice([12, 40, 150]))]
        texts += [edited(base, edits, pick) for edits in (0, 0, 1, 1, 2, 3, 4, 6, 9)]
    texts += [edited(common * 3, pick.randrange(6), pick) for _ in range(60)]  # one large group of near copies
    texts += [" ".join(common + [pick.choice(vocabulary) for _ in range(k)]) for k in range(12)]
    texts.append(" ".join(pick.choice(vocabulary) for _ in range(20_000)))
    ids = pick.sample(range(10_000), len(texts))
    expected = brute_groups(texts, ids, length, percent)
    assert found(documents(texts, ids), length=length, percent=percent) == expected
    assert len({group for _, _, group in expected}) < len(texts) - 40


def test_a_group_of_near_copies_is_not_compared_pair_by_pair(documents, monkeypatch):
    pick = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)] + [edited(base, 1 + i % 3, pick) for i in range(600)]
    compared = []

    def counted(pairs, *rest, verify=similarity_join.similar_pairs):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(similarity_join, "similar_pairs", counted)
    assert found(documents(texts)) == brute_groups(texts, range(len(texts)), 3, 90)
    assert sum(compared) < 20 * len(texts)


def test_join_of_no_rows_and_of_repeated_rows(documents):
    assert found(documents([])) == []
    assert found(documents(["a b c d", "a b c d", "", ""], [7, 7, 9, 9])) == [(7, 2, 7), (7, 2, 7), (9, 0, 9), (9, 0, 9)]


def test_join_with_null_ids(documents):
    rows = similar_documents(documents(["a b c d", "A b c d", "z"], [None, 5, None])).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(None, 2, 5), (5, 2, 5), (None, 1, None)}
