"""Quality classifier: random-indexing word vectors, pooled per document, under a small neural network.

Random indexing gives every word stem a fixed sparse random vector and adds
to it those of the words around it, over the whole corpus; stems used alike
end up with similar vectors.  A document is the mean of its word vectors.  A
two-layer network turns that into a score, and a temperature fitted on rows
the network did not learn from makes the score a calibrated probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.text import labelled_texts, remainder
from lakeworks.session import read_table

TOKENS = re.compile(r"\w+|[^\w\s]")
STEMS = 1 << 13
SIZE = 64
#: Stems whose sums travel together when the corpus counts are added up.
BLOCK = 256
MEMO_WORDS = 300_000
SLICE = 50_000


class StemIds(dict):
    """Number of each token's stem: case shape and first four characters, hashed to ``STEMS`` values."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        shape = "^" if len(token) > 1 and token.isupper() else ""
        self[token] = number = crc32((shape + token.lower()[:4]).encode()) % STEMS
        return number


def stem_ids(text: str | None, ids: StemIds) -> np.ndarray:
    tokens = TOKENS.findall(text or "")
    return np.fromiter(map(ids.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def random_index(seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Two places and two signs per stem: the non-zero entries of its random vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, SIZE, (STEMS, 2)), rng.choice([-1.0, 1.0], (STEMS, 2))


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the random vectors of the two words before and after each word of a task's texts."""
    places, signs = random_index()
    sums, ids = np.zeros(STEMS * SIZE), StemIds()
    for batch in batches:
        for text in batch["text"].to_pylist():
            stems = stem_ids(text, ids)
            for start in range(0, len(stems), SLICE):
                part = stems[start:start + SLICE + 2]
                for apart in (1, 2):
                    left, right = part[:-apart], part[apart:]
                    for word, near in ((left, right), (right, left)):
                        for k in range(2):
                            np.add.at(sums, word * SIZE + places[near, k], signs[near, k])
    blocks = sums.reshape(-1, BLOCK * SIZE)
    yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()),
                                      "sums": pa.array([b.tobytes() for b in blocks], pa.binary())})


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"].to_pylist(), strict=True):
            total[block] = total.get(block, 0.0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_pydict({"block": pa.array(list(total), pa.int32()),
                                      "sums": pa.array([v.tobytes() for v in total.values()], pa.binary())})


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector of length 1 per stem, learnt from every text of ``docs``.

    Each task sends one table of fixed size; the tables are added up by
    block of stems, so neither a task nor the driver holds more than a few MB.
    """
    parts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_context_sums, "block int, sums binary")
    added = parts.repartition(STEMS // BLOCK, "block").mapInArrow(_add_blocks, "block int, sums binary").toArrow()
    sums = np.zeros((STEMS // BLOCK, BLOCK * SIZE))
    for block, values in zip(added["block"].to_pylist(), added["sums"].to_pylist(), strict=True):
        sums[block] = np.frombuffer(values)
    context = sums.reshape(STEMS, SIZE)
    places, signs = random_index()
    own = np.zeros((STEMS, SIZE))
    np.add.at(own, (np.arange(STEMS)[:, None], places), signs)
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
    return unit(unit(own) + 0.5 * unit(context)).astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray, ids: StemIds) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    out = np.zeros((len(texts), SIZE), dtype=np.float32)
    for row, text in enumerate(texts):
        stems = stem_ids(text, ids)
        for start in range(0, len(stems), SLICE):
            out[row] += vectors[stems[start:start + SLICE]].sum(axis=0)
        out[row] /= max(1, len(stems))
    return out


@dataclass
class QualityNetwork:
    """Input scaling, two layers of weights and the temperature."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((rows - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -40, 40)))


def train_network(rows: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 4_000,
                  seed: int = 1) -> QualityNetwork:
    """Train on four fifths of the rows, at least once on each, and fit the temperature on the rest."""
    rng = np.random.default_rng(seed)
    rows, labels = rows.astype(float), labels.astype(float)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    layers = [rng.normal(0, 1 / np.sqrt(SIZE), (SIZE, hidden)), np.zeros(hidden), np.zeros(hidden),
              np.full(1, np.log(share / (1 - share)))]
    net = QualityNetwork(rows.mean(axis=0) if len(rows) else np.zeros(SIZE),
                         rows.std(axis=0) + 1e-4 if len(rows) else np.ones(SIZE), layers)
    if len(set(labels.tolist())) < 2:
        return net
    order = rng.permutation(len(rows))
    held, order = order[: len(rows) // 5], order[len(rows) // 5:]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    while step < steps:
        rng.shuffle(order)
        for start in range(0, len(order), 256):
            pick = order[start:start + 256]
            x = (rows[pick] - net.centre) / net.spread
            inner = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -40, 40))) - labels[pick]) / len(pick)
            back = error[:, None] * layers[2] * (1 - inner ** 2)
            grads = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), inner.T @ error + 1e-4 * layers[2],
                     np.array([error.sum()])]
            step += 1
            for k, g in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                layers[k] -= 0.003 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    logits, truth = net.logits(rows[held]), labels[held]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
    net.temperature = float(min(np.geomspace(0.5, 5, 40), key=loss)) if len(held) else 1.0
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> tuple[np.ndarray, QualityNetwork]:
    """Word vectors from all of ``docs`` and a network trained on at most ``max_rows`` labelled rows."""
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = StemIds()
        for batch in batches:
            rows = pooled(batch["text"].to_pylist(), vectors, ids)
            yield pa.RecordBatch.from_pydict({"key": batch["key"].cast(pa.string()), "label": batch["label"],
                                              "row": pa.array([r.tobytes() for r in rows], pa.binary())})

    table = (labelled_texts(docs, labels, "quality", max_rows).repartition(16)
             .mapInArrow(pool, "key string, label int, row binary").toArrow().sort_by("key"))
    rows = np.frombuffer(b"".join(table["row"].to_pylist()), dtype=np.float32).reshape(-1, SIZE)
    return vectors, train_network(rows, table["label"].to_numpy())


def quality_score(text: Column, vectors: np.ndarray, net: QualityNetwork) -> Column:
    """Probability from 0 to 1 that the text is good; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.probabilities(pooled(texts.to_pylist(), vectors, StemIds())), pa.float64())

    return score(text.cast("string"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    vectors, net = fit_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), vectors, net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
