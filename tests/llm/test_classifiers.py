"""Models trained here: held-out accuracy on invented rows, and defined results on odd ones."""

import numpy as np
from pyspark.sql import functions as F

from lakeworks.llm import classifier, rules, toxicity


def test_toxicity_finds_the_insult_and_leaves_the_rest(corpus):
    docs, labels = corpus
    model = toxicity.fit_severity(docs, labels.filter("doc_id % 3 <> 1"))
    rows = {r[0]: r for r in docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).select("doc_id", "s.*").collect()}
    assert len(rows) == docs.count()
    assert all(rows[i]["toxic"] == (i % 5 == 0) for i in range(300))
    assert not any(rows[i]["toxic"] for i in (1000, 1001, 1002, 1003))
    assert toxicity.drop_toxic(docs.withColumn("toxic", F.lit(1)), labels).count() == docs.count() - 60


def test_toxicity_without_labels_flags_nothing(corpus):
    docs, labels = corpus
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_cumulative_link_orders_grades():
    grades = np.repeat([0, 1, 2], 50)
    cols = np.repeat([0, 1, 2], 50)
    weights, thresholds = toxicity.fit_cumulative_link(np.arange(150), cols, grades, 3)
    assert weights[0] < weights[1] < weights[2] and thresholds[0] < thresholds[1]


def test_quality_scores_on_held_out_rows(corpus):
    docs, labels = corpus
    vectors, net = classifier.fit_quality(docs, labels.filter("doc_id % 4 <> 2"))
    scores = dict(docs.select("doc_id", classifier.quality_score(F.col("text"), vectors, net)).collect())
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(300) if i % 4 == 2]
    assert sum((scores[i] > 0.5) == (i % 6 != 0) for i in held) >= 0.95 * len(held)


def test_rule_counts_by_hand():
    text = "# one two three\none two three\n\n \t\none two three\n".encode()
    assert rules.rule_counts(text)[:5] == (10, 34, 1, 1, 9)
    assert rules.rule_counts(b"") == (0,) * 7
    assert rules.rule_counts("é è".encode())[:2] == (2, 2)


def test_repeated_words_against_brute_force():
    rng = np.random.default_rng(0)
    for n in range(0, 40):
        words = [bytes([97 + i]) for i in rng.integers(0, 3, n)]
        grams = [tuple(words[i:i + 3]) for i in range(n - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        assert rules.repeated_words(words) == len(covered)


def test_anomalous_documents_go_and_good_ones_stay(corpus):
    docs, labels = corpus
    kept = {r[0] for r in rules.drop_anomalous(docs, labels).select("doc_id").collect()}
    good = {i for i in range(300) if i % 6}
    assert len(good - kept) <= 1 and not kept & {1000, 1001, 1002, 1003}
    assert len(kept - good) <= 5
    assert rules.drop_anomalous(docs.limit(0), labels).count() == 0


def test_rules_learn_from_every_document(spark):
    # Made-up texts: 200,000 plain ones and a single one in capitals, all labelled good.
    plain = F.concat(F.lit("alpha beta "), F.col("id").cast("string"))
    docs = spark.range(200_001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 4, "ALPHA BETA").otherwise(plain).alias("text"))
    forest = rules.fit_rules(docs, docs.select("doc_id", F.lit(1).alias("quality")), keep_good=1.0)
    assert (forest.feature[np.isfinite(forest.cut)] == rules.SHARES.index("capital_share")).any()
    assert forest.level >= forest.scores(rules.rule_shares(np.array([rules.rule_counts(b"ALPHA BETA")])))[0]
