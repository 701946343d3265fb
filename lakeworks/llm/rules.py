"""Quality rules: an isolation forest over rule statistics finds documents unlike the others.

Every document gets a few counts that quality rules look at.  Two plain rules
reject short and repetitive texts outright.  For the rest, an isolation
forest measures how few random splits separate a document's statistics from
those of all good documents; the score from which on documents are rejected
is set on all labelled rows so that good documents stay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.text import stored, text_bytes
from lakeworks.session import read_table

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: UTF-8 bytes that continue a character.
CONTINUATION = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    place = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=n)
    pairs = ids[:-1] * len(place) + ids[1:]
    if len(place) >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(place) + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(n, dtype=bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum())


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    return (len(words), len(text.translate(None, SPACE + CONTINUATION)), size - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), size - len(text.translate(None, CAPITALS)),
            text.count(b"!") + text.count(b"?"))


def rule_shares(counts: np.ndarray) -> np.ndarray:
    """Statistics that do not depend on the length of a text, one row per text."""
    words, chars, symbols, dup_lines, repeats, capitals, marks = counts.T.astype(float)
    some = np.maximum(words, 1)
    return np.sqrt(np.column_stack([chars / some, symbols / some, dup_lines / some, repeats / some,
                                    capitals / np.maximum(chars, 1), marks / some]))


@dataclass
class IsolationForest:
    """Random complete trees as flat arrays; ``level`` is the score from which on a row is rejected."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    depth: int
    norm: float
    level: float = 1.0

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the node in which every row ends."""
        at_row = np.arange(len(rows))
        for feature, cut in zip(self.feature, self.cut, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at_row, feature[node]] >= cut[node])
            yield node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row: 2 to the power of minus its mean path length over the usual one."""
        total = np.zeros(len(rows))
        for path, node in zip(self.path, self.leaves(rows), strict=True):
            total += path[node]
        return 2.0 ** (-total / (len(self.path) * self.norm))


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random binary tree over ``n`` rows isolates one; ``n`` may be a fraction."""
    n = np.asarray(n, dtype=float)
    many = 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1)
    return np.where(n > 2, np.maximum(many, 1), np.clip(n - 1, 0, 1))


def random_trees(low: np.ndarray, high: np.ndarray, trees: int = 200, size: int = 256, seed: int = 11) -> IsolationForest:
    """Trees that cut the range between ``low`` and ``high`` at random, deep enough to tell ``size`` rows apart.

    Cutting the range of every row, not only what the usual rows span, gives
    odd rows short paths even when many of them are alike.  The paths are
    set by :func:`measure_paths`.
    """
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(size)))
    inner, nodes = (1 << depth) - 1, (1 << (depth + 1)) - 1
    feature, cut = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    for t in range(trees):
        held = {0: (low, high)}
        for node in range(inner):
            low_here, high_here = held.pop(node)
            below, above = high_here.copy(), low_here.copy()
            wide = np.flatnonzero(high_here > low_here)
            if len(wide):
                f = rng.choice(wide)
                feature[t, node] = f
                cut[t, node] = below[f] = above[f] = rng.uniform(low_here[f], high_here[f])
            held[2 * node + 1], held[2 * node + 2] = (low_here, below), (above, high_here)
    return IsolationForest(feature, cut, np.zeros((trees, nodes)), depth, float(usual_path(size)))


def measure_paths(forest: IsolationForest, ended: np.ndarray, size: int = 256) -> None:
    """Set the path lengths from the number of usual rows that ended in each node of each tree.

    Counts are taken as shares of ``size`` rows, so that scores do not depend
    on how many rows there are.  A path ends at the first node with no more
    than one such row; what is left in a last node lengthens it.
    """
    held = ended * (size / max(1, ended[0].sum()))
    for node in range(forest.feature.shape[1] - 1, -1, -1):
        held[:, node] = held[:, 2 * node + 1] + held[:, 2 * node + 2]
    alone = np.zeros(held.shape, dtype=bool)
    for node in range(held.shape[1]):
        if node:
            up = (node - 1) // 2
            alone[:, node] = alone[:, up]
            forest.path[:, node] = forest.path[:, up] + ~alone[:, up]
        alone[:, node] |= held[:, node] <= 1
    last = slice(forest.feature.shape[1], None)
    forest.path[:, last] += np.where(alone[:, last], 0, usual_path(held[:, last]))


COUNTS_TYPE = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">"


#: Names of the statistics of :func:`rule_shares`.
SHARES = ["char_share", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "mark_share"]
SHARES_TYPE = "struct<" + ", ".join(f"{c}: double" for c in SHARES) + ">"


def _columns(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])


def _counted(texts: pa.Array) -> np.ndarray:
    return np.array([rule_counts(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))


def fit_rules(docs: DataFrame, labels: DataFrame, keep_good: float = 0.998) -> IsolationForest:
    """Fit the forest to all good documents and set its level.

    The range of the statistics comes from every document, the path lengths
    and the level from every labelled good one.  Each is an aggregate that
    Spark computes over the statistics, which are stored once.

    The level is the lowest score, in steps of 0.00001, that keeps the share
    ``keep_good`` of the labelled good documents.  Without labelled good
    documents nothing is rejected.
    """
    @F.arrow_udf(SHARES_TYPE)
    def shares(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in rule_shares(_counted(texts)).T], names=SHARES)

    good = labels.filter(F.col("quality").cast("int") > 0).select(F.col("doc_id").alias("key"), F.lit(True).alias("good"))
    measured = docs.select(F.col("doc_id").alias("key"), shares(text_bytes(F.col("text"))).alias("s"))
    rows = stored(measured.join(good, "key", "left").select("s.*", F.col("good").isNotNull().alias("good")), "rule-shares")
    ends = rows.agg(F.count_if("good"), *[F.min(c) for c in SHARES], *[F.max(c) for c in SHARES]).first()
    low, high = np.array([v or 0.0 for v in ends[1:]]).reshape(2, -1)
    forest = random_trees(low, high)
    usual = rows.filter("good") if ends[0] else rows
    nodes = forest.path.shape[1]

    def count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended = np.zeros(forest.path.shape, dtype=np.int64)
        for batch in batches:
            for mine, node in zip(ended, forest.leaves(_columns(batch.columns)), strict=True):
                mine += np.bincount(node, minlength=nodes)
        place = np.flatnonzero(ended)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(ended.flat[place])], names=["place", "ended"])

    counts = usual.select(*SHARES).mapInArrow(count_ends, "place long, ended long").groupBy("place").agg(F.sum("ended").alias("ended")).toArrow()
    ended = np.zeros(forest.path.shape)
    ended.flat[counts["place"].to_numpy()] = counts["ended"].to_numpy()
    measure_paths(forest, ended)

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(np.ceil(forest.scores(_columns(columns)) * 1e5) / 1e5)

    forest.level = usual.select(score(*SHARES).alias("score")).agg(F.percentile("score", F.lit(keep_good))).first()[0] if ends[0] else 1.1
    return forest


def judge_rules(text: Column, forest: IsolationForest) -> Column:
    """Struct of the rule counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

    A null or empty text has no words and fails the length rule.
    """
    @F.arrow_udf(COUNTS_TYPE[:-1] + ", base_failed: boolean, anomaly: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        counts = _counted(texts)
        words, repeats = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
        failed = (words < 50) | (100 * repeats > 50 * words)
        anomaly = forest.scores(rule_shares(counts))
        return pa.StructArray.from_arrays(
            [*(pa.array(c) for c in counts.T), pa.array(failed), pa.array(anomaly),
             pa.array(~failed & (anomaly <= forest.level))], names=[*COUNTS, "base_failed", "anomaly", "kept"])

    return judge(text_bytes(text))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    forest = fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", judge_rules(F.col("text"), forest).alias("r")).select(
        "doc_id", *(f"r.{c}" for c in COUNTS[:5]), "r.base_failed", "r.kept", "r.anomaly")


def drop_anomalous(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    forest = fit_rules(docs, labels)
    return docs.filter(judge_rules(F.col("text"), forest)["kept"])
