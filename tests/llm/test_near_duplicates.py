"""Near-duplicate groups against brute force."""

import random

import numpy as np

from lakeworks.llm import near_duplicates
from tests.llm.conftest import invented
from tests.llm.test_copies_and_leaks import brute_components


def test_groups_equal_brute_force_in_parts_of_any_size(spark, monkeypatch):
    rng = random.Random(12)
    texts = {}
    for _ in range(4):
        words = invented(rng, 90).split()
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts) + 10] = " ".join(copy)
    texts |= {1: None, 2: "", 3: "Two words", 4: "two  WORDS", 5: "two words more", 6: texts[12], 7: " \n"}
    docs = spark.createDataFrame([(k, t, True) for k, t in texts.items()], "doc_id long, text string, kept boolean")
    want = brute_components(texts, 4, 80)
    for size in (1_024, 2):
        monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", size)
        rows = near_duplicates.near_duplicates(docs, width=4).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_copies_linked_only_through_their_original(spark):
    """Each copy is near its original and too far from every other copy."""
    rng = random.Random(2)
    words = invented(rng, 200).split()
    texts = {100: " ".join(words)}
    for i in range(12):
        at = 3 + 16 * i
        texts[i] = " ".join([*words[:at], *("new%d" % j for j in range(15)), *words[at + 15:]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert got == {k: c for k, (_, c) in brute_components(texts, 4, 80).items()} and set(got.values()) == {0}


def test_repeated_and_missing_keys_and_no_rows(spark):
    a, b = "one two three four five six seven", "eight nine ten eleven twelve"
    docs = spark.createDataFrame([(7, a), (7, a), (7, b), (9, b), (None, a)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs, width=4).collect()), key=repr)
    assert got == [(7, 2, 7, True), (7, 4, 7, True), (7, 4, 7, True), (9, 2, 7, False), (None, 4, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_do():
    """Also for sets much smaller than the number of bins."""
    rng = np.random.default_rng(3)
    for common, own in ((8, 1), (80, 10), (4000, 500)):
        agree = []
        for _ in range(200):
            x = rng.integers(0, 1 << 63, common + 2 * own, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(x[:common + own]), np.sort(np.append(x[:common], x[common + own:]))
            agree.append((near_duplicates.signature(a) == near_duplicates.signature(b)).mean())
        assert abs(np.mean(agree) - common / (common + 2 * own)) < 0.03
