"""Source mixing, URL rules, token attribution, lattice likelihood and web archives on small rows."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lakeworks.llm import lattice, mixing, token_counts, url_rules, warc


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 50 else None) for i in range(3000)] + [(9000, None, "a"), (9001, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    assert sorted(mix) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in mix:
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        target[source[r["doc_id"]]] = r["target"]
        assert 0 <= r["copies"] <= 3
    total = sum(r["size"] for r in mix)
    assert sum(taken.values()) <= total and sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    kept = mixing.keep_mixed(docs.withColumn("copies", F.lit("clash")))
    assert kept.columns[-1] == "copies" and kept.count() == sum(r["copies"] for r in mix)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_curated_rules_longest_wins(spark):
    want = {"http://a.NET/x": ("a.net", "/x", "net/", "block"), "http://example.net/en/1?q=/": ("example.net", "/en/1", "example.net/en/", "allow"),
            "https://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"), "http://x.org/fr/a#b": ("x.org", "/fr/a", "org/fr/", "allow"),
            "http://planet/": ("planet", "/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages).collect()}
    assert got == dict(enumerate(want.values()))
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_spread_to_like_urls(spark):
    urls = [(f"http://s{i % 9}.net/shop/{i}",) for i in range(90)] + [(f"http://s{i}.com/shop/{i}",) for i in range(10)]
    urls += [(f"http://s{i % 9}.com/news/{i}",) for i in range(50)]
    pages = spark.createDataFrame([(i, u) for i, (u,) in enumerate(urls)], "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages).collect()}
    assert {verdicts[i] for i in range(100)} == {"block"} and {verdicts[i] for i in range(100, 150)} == {"allow"}


def test_tokens_that_always_come_together_are_mined_as_one(spark):
    """Forty shared path segments have a million million subsets."""
    long = "/".join(f"part{i}" for i in range(40))
    urls = [f"http://s{i}.net/{long}/{i}" for i in range(60)] + [f"http://s{i}.com/{long}/{i}" for i in range(10)] + [f"http://t{i}.com/news" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages).collect()}
    assert {verdicts[i] for i in range(70)} == {"block"} and {verdicts[i] for i in range(70, 130)} == {"allow"}


@pytest.mark.parametrize("rule,want", [("start", [2, 1, 0]), ("end", [1, 1, 1]), ("most", [1, 2, 0])])
def test_crossing_tokens_follow_the_rule(rule, want):
    ends, bounds = np.array([3, 8, 12]), np.array([4, 10, 12])
    if rule == "end":
        assert token_counts.attribute(ends, bounds, rule).tolist() == want
    else:
        assert token_counts.attribute(ends, bounds, rule).sum() == 3
        assert token_counts.attribute(ends, bounds, rule).tolist() == want


def test_token_counts_add_up(spark):
    import tiktoken
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("whole", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(1, "Title", "one two\n\n\nthree é\n"), (2, None, None), (3, "", "x" * 30_000), (4, "a\n", "")]
    docs = spark.createDataFrame(rows, "doc_id long, title string, text string")
    for rule in token_counts.RULES:
        got = token_counts.section_tokens(docs, ranks, fields=("title", "text"), rule=rule).collect()
        for key, title, text in rows:
            whole = f"{title or ''}\n{text or ''}"
            mine = [r for r in got if r["doc_id"] == key]
            assert sum(r["n_tokens"] for r in mine) == len(coder.encode_ordinary(whole))
            assert sum(r["n_bytes"] for r in mine) == len(whole.encode())
            assert {r["field"] for r in mine} == {"title", "text"}


def test_lattice_sums_all_segmentations():
    pieces = lattice.Pieces({"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "▁ab": -4.0}, 3, -9.0)

    def every(text):
        if not text:
            return 1.0
        return sum(math.exp(s) * every(text[len(p):]) for p, s in pieces.scores.items() if text.startswith(p))

    for word in ("a", "ab", "abab", "bbab"):
        # The bare start may also be spelled byte by byte, here of no weight.
        assert pieces.log_marginal(word) == pytest.approx(math.log(every("▁" + word)), abs=1e-3)
    assert pieces.log_marginal("z") < -8


def test_probabilities_of_all_words_and_the_end_add_up_to_one():
    """Every word of up to 12 letters; the rest of the mass is below a thousandth."""
    pieces = lattice.Pieces({"▁a": math.log(0.4), "▁b": math.log(0.15), "a": math.log(0.25), "b": math.log(0.1), "ab": math.log(0.1)}, 2, -99.0)
    words = ["".join(w) for n in range(1, 13) for w in itertools.product("ab", repeat=n)]
    seen = {"a": (5, [5, 0]), "ab": (3, [1, 2]), "bbb": (1, [0, 1])}
    texts = np.array([2, 1])
    model = lattice.WordModel(12, 4, 0.5, np.array([8, 4]), np.array([3, 3]), texts)
    total, counts = np.array([seen.get(w, (0, None))[0] for w in words]), np.array([seen.get(w, (0, [0, 0]))[1] for w in words])
    table = model.table(np.append(total, 3), np.vstack([counts, texts]), np.array([*map(pieces.log_marginal, words), -np.inf]))
    assert (10 ** table[:, 3:]).sum(axis=0) == pytest.approx([1, 1], abs=2e-3)


def test_long_blanks_have_the_tokens_of_the_whole_text():
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("t", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for blank in (" ", "\n", "\t ", "\u3000"):
        for text in ("a" + blank * 1500 + "b c", blank * 1500, "x" + blank * 1500, blank * 1200 + "'s" + blank * 1100 + "!"):
            assert token_counts.encode(coder, text) == coder.encode_ordinary(text)
    assert sum(map(len, coder.decode_tokens_bytes(token_counts.encode(coder, "a" + " " * 1_000_000 + "b")))) == 1_000_002


def test_likelihood_baseline_and_odd_rows(spark, corpus, monkeypatch):
    docs = corpus[0].withColumn("train", F.col("doc_id") % 5 != 1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = file.read()
    rows = docs.select("doc_id", "text", "train").collect()
    counts = Counter(w for r in rows if r["train"] for w in [*(r["text"] or "").lower().split(), None])
    tokens, distinct = sum(counts.values()), len(counts)
    for common in (300_000, 50):
        monkeypatch.setattr(lattice, "COMMON_WORDS", common)
        got = {r["doc_id"]: r for r in lattice.lattice_scores(docs, vocabulary).collect()}
        assert len(got) == len(rows)
        for r in rows:
            words = [*(r["text"] or "").lower().split(), None]
            base = sum(math.log10((counts[w] + 0.5) / (tokens + 0.5 * (distinct + 1))) for w in words)
            mine = got[r["doc_id"]]
            assert (mine["n_tokens"], mine["n_known"], mine["train_tokens"]) == (len(words), sum(w in counts for w in words), tokens)
            assert mine["base_score"] == pytest.approx(base, rel=1e-5) and mine["score"] < 0
    assert lattice.lattice_scores(docs.limit(0), vocabulary).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>\n" * 20_000
    rows = [(1, "http://a/\r\nb", big), (2, "http://b/", big), (3, None, None), (4, "u", ""), (5, "u", "<b>"), (6, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, str(tmp_path / "warc"))
    got = {int(r["page"]): r for r in warc.read_archives(manifest).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6] and all(r["complete"] for r in got.values())
    assert {k: r["refers_to"] for k, r in got.items()} == {1: None, 2: "1", 3: None, 4: "3", 5: None, 6: None}
    for key, _, html in rows:
        body = (html or "").encode()
        assert (got[key]["payload_bytes"], got[key]["payload_digest"]) == (len(body), warc.digest(body))
        assert got[key]["payload"] == (None if got[key]["refers_to"] else body)
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_missing_segment_is_reported(spark, tmp_path):
    records = list(warc.page_records("7", "u", b"x" * 5_000, None, segment_bytes=1_000))
    path = tmp_path / "cut.warc.gz"
    path.write_bytes(b"".join(warc.gzip.compress(r) for i, r in enumerate(records) if i != 2))
    manifest = spark.createDataFrame([(str(path), 1)], "path string, records long")
    (row,) = warc.read_archives(manifest).collect()
    assert (row["page"], row["complete"], row["payload"]) == ("7", False, None)
