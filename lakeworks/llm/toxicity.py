"""Toxicity: ordinal regression that predicts a severity grade from sparse word features.

A cumulative-link model shares one weight per feature across all ordered
grades: ``P(grade <= j) = sigmoid(threshold_j - weights . features)``.  The
score of a text is its expected severity.  Features are the words of a text
and their first three to five letters, so inflected and compound forms of a
word count as well; only features that tell toxic from clean rows apart are
kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.text import LETTERS, labelled_texts
from lakeworks.session import read_table

PREFIXES = (3, 4, 5)
MEMO_WORDS = 300_000


def word_features(word: str) -> list[str]:
    """The word itself and its opening letters."""
    return ["=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)]


def text_features(text: str | None) -> set[str]:
    return {f for word in set(LETTERS.findall((text or "").lower())) for f in word_features(word)}


@dataclass
class SeverityModel:
    """Weights by feature, the ordered thresholds between grades, and the least toxic probability to flag."""

    weights: dict[str, float]
    thresholds: np.ndarray
    flag_at: float = 0.5

    def severities(self, texts: Iterator[str | None]) -> np.ndarray:
        """Probability of each grade, one row per text."""
        memo: dict[str, tuple[str, ...]] = {}
        sums = []
        for text in texts:
            found: set[str] = set()
            for word in set(LETTERS.findall((text or "").lower())):
                hits = memo.get(word)
                if hits is None:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    hits = memo[word] = tuple(f for f in word_features(word) if f in self.weights)
                if hits:
                    found.update(hits)
            sums.append(sum(self.weights[f] for f in sorted(found)))
        below = _sigmoid(self.thresholds[None, :] - np.array(sums, dtype=float)[:, None])
        edges = np.hstack([np.zeros((len(sums), 1)), below, np.ones((len(sums), 1))])
        return np.diff(edges, axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, n_features: int,
                        steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds by gradient descent on the likelihood.

    ``rows`` and ``cols`` name the non-zero entries of the feature matrix.
    The thresholds are a first value plus positive gaps, which keeps them ordered.
    """
    n, top = len(grades), int(grades.max(initial=1))
    weights = np.zeros(n_features)
    free = np.concatenate([[2.0], np.zeros(top - 1)])
    moments = [np.zeros(n_features + top), np.zeros(n_features + top)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        z = np.bincount(rows, weights[cols], minlength=n)
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = edge[grades + 1] - z, edge[grades] - z
        high, low = _sigmoid(upper), _sigmoid(lower)
        high[grades == top], low[grades == 0] = 1.0, 0.0
        share = np.maximum(high - low, 1e-9)
        d_high, d_low = high * (1 - high) / share, low * (1 - low) / share
        d_z = (d_high - d_low) / n
        d_edge = np.array([(d_low[grades == j + 1].sum() - d_high[grades == j].sum()) / n for j in range(top)])
        tail = np.cumsum(d_edge[::-1])[::-1]
        d_free = np.concatenate([tail[:1], tail[1:] * np.exp(free[1:])])
        grad = np.concatenate([np.bincount(cols, d_z[rows], minlength=n_features) + ridge * weights, d_free])
        moments[0] = 0.9 * moments[0] + 0.1 * grad
        moments[1] = 0.99 * moments[1] + 0.01 * grad * grad
        move = 0.05 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
        weights, free = weights - move[:n_features], free - move[n_features:]
    return weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def flagging_level(toxic: np.ndarray, truth: np.ndarray) -> float:
    """The probability between 0.1 and 0.5 from which on flagging gives the best F1 on labelled rows."""
    order = np.argsort(-toxic, kind="stable")
    hits = np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + truth.sum())
    f1[:-1][np.diff(toxic[order]) == 0] = 0.0
    last = int(np.argmax(f1))
    after = toxic[order][last + 1] if last + 1 < len(order) else 0.0
    return float(np.clip((toxic[order][last] + after) / 2, 0.1, 0.5))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            counts[label > 0].update(text_features(text))
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()),
                                      "clean": pa.array([counts[0][f] for f in names], pa.int64()),
                                      "toxic": pa.array([counts[1][f] for f in names], pa.int64())})


def marked_features(sample: DataFrame, most: int, least_evidence: float = 15.0) -> list[str]:
    """Features that are clearly commoner in toxic rows than in clean ones, strongest first.

    Strength is the likelihood ratio of "the share of toxic rows differs
    where the feature occurs" against "it is the same everywhere".
    """
    totals = {r["toxic"]: r["n"] for r in
              sample.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    if not n_toxic or not n_clean:
        return []
    share = n_toxic / (n_toxic + n_clean)
    counts = (sample.mapInArrow(_count_features, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    seen = F.col("clean") + F.col("toxic")
    part = lambda n, p: F.when(n > 0, n * F.log(n / (seen * F.lit(p)))).otherwise(F.lit(0.0))
    evidence = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    strong = counts.filter(F.col("toxic") > seen * F.lit(share)).withColumn("evidence", evidence)
    return [r["feature"] for r in strong.filter(F.col("evidence") >= least_evidence)
            .orderBy(F.desc("evidence"), "feature").limit(most).collect()]


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000,
                 max_features: int = 3_000, grades: int = 3) -> SeverityModel:
    """Fit the severity model on at most ``max_rows`` labelled texts.

    Labels above 1 are taken as grades.  Where the labels only say toxic or
    not, the toxic rows are graded 1 to ``grades`` by how many marked
    features they hold, in equal parts.  Without rows of both kinds the
    model finds nothing toxic.
    """
    sample = labelled_texts(docs, labels, label, max_rows).select("text", "label").repartition(16)
    names = marked_features(sample, max_features)
    if not names:
        return SeverityModel({}, np.array([20.0]))
    place = {f: i for i, f in enumerate(names)}

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(place[f] for f in text_features(t) if f in place) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "found": pa.array(found, pa.list_(pa.int32()))})

    table = sample.mapInArrow(active, "label int, found array<int>").toArrow()
    label_of = np.maximum(table["label"].to_numpy(), 0).astype(int)
    found = table["found"].combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    if label_of.max() == 1:
        cuts = np.quantile(sizes[label_of > 0], np.arange(1, grades) / grades)
        label_of = np.where(label_of > 0, 1 + np.searchsorted(cuts, sizes, side="left"), 0)
    _, graded = np.unique(np.concatenate([[0], label_of]), return_inverse=True)
    rows, cols = np.repeat(np.arange(len(sizes)), sizes), found.flatten().to_numpy()
    weights, thresholds = fit_cumulative_link(rows, cols, graded[1:], len(names))
    toxic = 1 - _sigmoid(thresholds[0] - np.bincount(rows, weights[cols], minlength=len(sizes)))
    return SeverityModel({f: float(w) for f, w in zip(names, weights, strict=True)}, thresholds,
                         flagging_level(toxic, label_of > 0))


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct column ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic``.

    A null or empty text has no features and so the severity of a clean text.
    """
    @F.arrow_udf("struct<severity: double, grade: int, toxic: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        p = model.severities(texts.to_pylist())
        expected = p @ np.arange(p.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(expected), pa.array(p.argmax(axis=1).astype(np.int32)), pa.array(1 - p[:, 0] >= model.flag_at)],
            names=["severity", "grade", "toxic"])

    return judge(text.cast("string"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity, likeliest grade and toxic flag of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("s")).select("doc_id", "s.*")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    model = fit_severity(docs, labels)
    return docs.filter(~severity(F.col("text"), model)["toxic"])
