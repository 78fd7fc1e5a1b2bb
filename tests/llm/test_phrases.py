"""Phrases against counts of everything in plain Python."""

import random
import re
from collections import Counter

import pytest

from forgepulse.llm.phrases import phrase_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, most, least, covered, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, most + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        listed = []
        for p, a in candidates.items():
            inside = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not any(100 * b >= covered * a for b in inside):
                score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("sample", [0.0, 0.2, 1.0])
@pytest.mark.parametrize("most", [3, 4])
def test_phrases_equal_full_counts(spark, sample, most):
    pick = random.Random(most)
    vocabulary = ["New", "york", "city", "São", "paulo", "a", "a", "the", "b c", "ﬁ", "x\x00y"] + [f"w{i}" for i in range(15)]
    rows = [(None, "en"), ("", None), ("\n\t ,;", "de"), ("a " * 3000, "en"), ("New york", "fr")]
    for k in range(150):
        words = [pick.choice(vocabulary) for _ in range(40)] + ["New", "york", "city"] * (k % 3)
        rows.append(("".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\r\n", "."]) for w in words), pick.choice(["en", "en", "de", None])))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, words long, phrase string")
    how = {"most": most, "least": 4, "covered": 50, "top": 60}
    found = sorted(tuple(r) for r in phrase_collocations(docs, sample=sample, **how).collect())
    assert found == brute(rows, **how)
    assert len(found) > 100


def test_no_documents(spark):
    assert phrase_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
