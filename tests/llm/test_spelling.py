"""Spelling variants against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from starmart.llm.spelling import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long))
    )


def expected(texts: list[str | None]) -> dict:
    lower = {c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(
        "".join(lower.get(c, c) for c in run)
        for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if one_edit_apart(w, x)]
        near[w] = len(others)
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
    rows = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (forms[w], root, n, near[w], counts.get(forms[w]))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abÀé", k=rng.randint(6, 9))) for _ in range(120)]
    words += ["aaaaaaa", "aaaaaaaa", "ÉCOLIERS", "écoliers", "x" * 3000, "x" * 3001]
    # Forms of forms: each is ten times as frequent as the one before.
    chain = ["colourful"] * 300 + ["colorful"] * 30 + ["coloful"] * 3
    runs = [w.upper() if rng.random() < 0.1 else w for w in words * 3] + chain
    rng.shuffle(runs)
    texts = [None, "", "?!"] + [" ".join(runs[i : i + 9]) + "." for i in range(0, len(runs), 9)]
    docs = spark.createDataFrame([(t, 1, "k") for t in texts], "text string, n int, word string")
    found = {
        r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
        for r in spelling_variants(docs).collect()
    }
    assert found == expected(texts)
    assert found["coloful"][:2] == ("colorful", "colourful")


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
