"""Spelling variants against brute force, on invented words."""

import random
import re
from collections import Counter

import pytest

from lakeworks.llm.spelling import last_forms, spelling_variants, word_counts


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_variants(counts, ratio=5):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return out


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abçé", k=rng.randint(1, 6)))
        counts[word] = 5 ** rng.randint(0, 6)
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 30, "aaaaaaaaa": 200, "x": 1, "": 3, "l" * 3000: 2, "l" * 3001: 20}
    rows = [*counts.items(), (None, 4), ("x", 0)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == brute_variants(counts) and len(got) == len(counts)


def test_word_counts_equal_a_pattern(spark):
    texts = ["Naïve NAÏVE naÏve été×deux — кот straße Straße_straße", None, "", "a1bcdef " * 9, "x" * 100_000 + " naïve"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    want = Counter()
    for t in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = dict(map(tuple, word_counts(docs, letters=5, least=2).collect()))
    assert got == {w: n for w, n in want.items() if n >= 2 and len(w) >= 5} and "bcdef" in got


def test_no_words_and_a_bad_ratio(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(nothing, ratio=1)


def test_long_ways_end_at_their_last_form(spark):
    forms = spark.createDataFrame([(i, i + 1) for i in range(20)], "id long, root long")
    assert dict(last_forms(forms).select("id", "root").collect()) == {i: 20 for i in range(20)}
