"""Near copies and benchmark leaks against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakeworks.llm import decontamination, near_copies
from lakeworks.llm.components import connected_components
from tests.llm.conftest import invented


def brute_components(texts, width, percent):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {k: grams(t) for k, t in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k]) for k in texts}


def test_near_copies_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = {}
    for base in range(6):
        words = invented(rng, 80).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts) + 10] = " ".join(copy)
    texts |= {1: None, 2: "", 3: "Two words", 4: "two  WORDS", 5: "two words more", 6: texts[12]}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, component_id int")
    want = brute_components(texts, 4, 85)
    for chunk in (1_024, 2):
        monkeypatch.setattr(near_copies, "CHUNK", chunk)
        got = {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs).collect()}
        assert got == want
    kept = near_copies.drop_near_copies(docs, 4, 85)
    assert kept.columns == docs.columns and kept.count() == len({c for _, c in want.values()})


def test_large_blocks_lose_no_link(spark, monkeypatch):
    """Copies drift apart step by step, so that many links exist between a few texts only."""
    rng = random.Random(21)
    texts = {}
    for _ in range(2):
        words = invented(rng, 60).split()
        for _ in range(30):
            words[rng.randrange(len(words))] = f"w{len(texts)}"
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = brute_components(texts, 4, 85)
    for chunk in (1, 3):
        monkeypatch.setattr(near_copies, "CHUNK", chunk)
        assert {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs).collect()} == want


def test_no_text_is_lost_with_a_shared_id(spark):
    a, b = "one two three four five six seven", "eight nine ten eleven twelve"
    docs = spark.createDataFrame([(3, a), (7, a), (7, b), (9, b), (11, a)], "doc_id long, text string")
    assert sorted(map(tuple, near_copies.drop_near_copies(docs).collect())) == [(3, a), (7, b), (7, a)]


def test_near_copies_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copies(docs).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_alignment_equals_full_table():
    rng = random.Random(1)
    pairs = sorted(((bytes(rng.choices(b"abc", k=rng.randint(1, 12))), bytes(rng.choices(b"abc", k=rng.randint(0, 20))))
                    for _ in range(200)), key=lambda p: len(p[0]))
    fewest = []
    for item, text in pairs:
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            after = [i + 1]
            for j, y in enumerate(text):
                after.append(min(row[j] + (x != y), row[j + 1] + 1, after[j] + 1))
            row = after
        fewest.append(min(row))
    items, texts = ([np.frombuffer(p[side], np.uint8) for p in pairs] for side in (0, 1))
    for most in [np.full(len(pairs), m) for m in range(4)] + [np.arange(len(pairs)) % 5]:
        assert decontamination.aligned_edits(items, texts, most).tolist() == np.minimum(fewest, most + 1).tolist()
        for n in range(0, len(pairs), 9):
            alone = decontamination.aligned_edits(items[n:n + 1], texts[n:n + 1], most[n:n + 1])
            assert alone.tolist() == [min(fewest[n], most[n] + 1)]


def test_items_of_one_template_are_told_apart():
    rng = random.Random(6)
    start, end = invented(rng, 12), invented(rng, 12)
    items = [f"{start} {invented(rng, 4)} {end}".encode() for _ in range(600)]
    text = items[77].replace(b"a", b"o", 1)
    finder = decontamination.LeakFinder(items, 0.05)
    texts = [b"before it " + text + b" after it", items[5], b"", start.encode()]
    budget = finder.budget
    want = []
    for body in texts:
        region = np.frombuffer(decontamination.plain(body), np.uint8)
        edits = [int(decontamination.aligned_edits([i], [region], budget[n:n + 1])[0]) for n, i in enumerate(finder.items)]
        want.append({n: e for n, e in enumerate(edits) if e <= budget[n]})
    assert finder.find(texts) == want and want[0][77] == 1 and want[1][5] == 0


def test_leaks_within_the_edit_budget_are_found(spark):
    rng = random.Random(3)
    items = [invented(rng, 30) for _ in range(5)]
    docs = {i: invented(rng, 100) for i in range(20)}
    want = {}
    for i in range(0, 20, 2):
        item = list(items[i % 5].upper())
        for _ in range(3):
            item[rng.randrange(len(item))] = "q"
        docs[i] = docs[i][:200] + "\n" + "".join(item) + ". " + docs[i][200:]
        want[i] = i % 5
    docs |= {30: None, 31: "", 32: items[0][:20], 33: "A Short, one", 34: "shorter ashort one"}
    want[33] = 9
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "short one"), (10, "?")], "item_id long, text string")
    for block in (1 << 20, 200):
        found = decontamination.benchmark_leaks(table, benchmark, block_bytes=block).collect()
        assert {r["doc_id"]: r["item_id"] for r in found} == want
    assert {r[0] for r in decontamination.drop_leaked(table, benchmark).collect()} == set(docs) - set(want)
    assert decontamination.drop_leaked(table, benchmark.limit(0)).count() == len(docs)
    assert decontamination.benchmark_leaks(table, benchmark.withColumn("edits", F.lit(1)).limit(0)).count() == 0
