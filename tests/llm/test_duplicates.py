"""Repeats, near and exact duplicates against plain Python over every pair or position."""

import hashlib
import random
from collections import Counter

from forgepulse.llm.exact import chunk_ends, exact_duplicates
from forgepulse.llm.repeats import remove_repeats
from forgepulse.llm.simhash import near_duplicates

WORDS = [f"w{i:02d}" for i in range(60)]


def passage(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def brute_repeats(texts, length):
    held = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in held for i in range(len(t) - length + 1))
    out = []
    for t in held:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rest = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return out


def test_repeats_match_brute_force(documents):
    shared = [passage(s, 40) for s in range(3)]
    texts = [passage(100 + k, k * 5) + shared[k % 3][: 60 + 9 * k] + passage(200 + k, k * 3) for k in range(14)]
    texts += [None, "", "short", "aaaa" * 60, "a" * 100 + "b", shared[0], shared[0], "é" * 90, shared[1] + " " + shared[1]]
    rows = {r.doc_id: r for r in remove_repeats(documents(texts), length=80, prefix=20).collect()}
    found = [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for _, r in sorted(rows.items())]
    assert found == brute_repeats(texts, 80)
    assert any(0 < r.n_removed < r.n_bytes and r.kept is not None for r in rows.values())


def test_repeats_of_no_rows(documents):
    assert remove_repeats(documents([]), length=80, prefix=20).collect() == []


def test_near_duplicates_are_all_components_of_the_distance_graph(documents):
    base = passage(1, 400).split()
    texts = []
    for k in range(40):  # a growing number of changed words makes chains of near fingerprints
        words = list(base)
        for i in range(k // 2):
            words[(i * 37) % 400] = f"x{i}"
        texts.append(" ".join(words))
    texts += [passage(s, 30) for s in range(20)] + [None, "", " \n", "One", "one", texts[0].upper()]
    rows = sorted(near_duplicates(documents(texts)).collect())
    prints = [int(r.fingerprint, 16) for r in rows]
    label = list(range(len(rows)))
    changed = True
    while changed:
        near = [min(label[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
        changed, label = near != label, near
    assert [r.component_id for r in rows] == label
    assert len(set(label)) < len(set(prints)) and prints[60] == prints[61] == prints[62] == 0


def test_near_duplicates_of_no_rows(documents):
    assert near_duplicates(documents([])).collect() == []


def test_exact_duplicates_keep_the_largest_id(documents):
    long = passage(3, 3000)
    texts = [long, long.upper(), long + ".", "É", "é", None, "", "same", "same"]
    rows = exact_duplicates(documents(texts, ids=[5, 9, 6, 1, 2, 3, 4, 8, 8])).collect()
    by_id = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert by_id == {(5, 9, 2), (9, 9, 2), (6, 6, 1), (1, 1, 1), (2, 2, 1), (3, 4, 2), (4, 4, 2), (8, 8, 2)}
    assert sum(r.kept for r in rows) == 6 and sum(r.kept for r in rows if r.doc_id == 8) == 1
    assert {r.text_sha256 for r in rows if r.doc_id in (5, 9)} == {hashlib.sha256(long.encode()).hexdigest()}


def test_exact_duplicates_with_null_ids_and_no_rows(documents):
    rows = exact_duplicates(documents(["a", "A"], ids=[None, 1])).collect()
    assert [(r.keep_id, r.kept) for r in sorted(rows, key=lambda r: r.kept)] == [(1, False), (1, True)]
    assert exact_duplicates(documents([])).collect() == []


def test_chunks_cover_the_text_and_meet_again_after_an_edit():
    text = passage(5, 40_000).encode()
    ends, edited = chunk_ends(text), chunk_ends(b"new start " + text)
    assert ends[-1] == len(text) and ends == sorted(set(ends)) and len(ends) > 20
    assert len({e + 10 for e in ends} & set(edited)) > len(ends) - 5
    assert chunk_ends(b"") == [0] and chunk_ends(b"z" * 200_000)[-1] == 200_000
