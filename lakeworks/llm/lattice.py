"""Likelihood of a text under a subword lattice.

The pieces of an existing subword vocabulary span a lattice over each word:
every path spells the word.  A forward recursion in log space adds up the
probabilities of all paths, so a word needs no single segmentation.  Pieces
never cross words, so the recursion over a text is the sum over its words.

Words seen in the training texts have an arc of their own beside the paths
of pieces; absolute discounting moves the rest of the mass to the pieces.
The probabilities are kept per class of training text (such as its
language), and the class of a scored text is summed out.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.text import remainder, stored, text_bytes
from lakeworks.session import read_table

#: Words that every task holds in memory; the others are looked up by a join.
COMMON_WORDS = 300_000
HELD_WORDS = 400_000
START = "▁"
END = b""


@dataclass
class Pieces:
    """Log probability of every piece of the vocabulary, and of spelling an unknown character byte by byte."""

    scores: dict[str, float]
    longest: int
    byte_score: float

    def log_marginal(self, word: str) -> float:
        """Log of the summed probability of all segmentations of ``word``."""
        text, get, longest = START + word, self.scores.get, self.longest
        ahead = [0.0]
        for end in range(1, len(text) + 1):
            terms = []
            for begin in range(max(0, end - longest), end):
                score = get(text[begin:end])
                if score is not None:
                    terms.append(ahead[begin] + score)
            if not terms or end == 1:
                terms.append(ahead[end - 1] + self.byte_score * len(text[end - 1].encode(errors="replace")))
            best = max(terms)
            ahead.append(best if len(terms) == 1 else best + log(sum([exp(t - best) for t in terms])))
        return ahead[-1]


def count_words(docs: DataFrame, classes: int) -> DataFrame:
    """``word``, ``total`` and ``counts`` (per class) over the training texts.

    ``docs`` has ``text`` and ``class``, null for texts that are only scored;
    their words are listed with a count of 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for k, counter in held.items():
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(list(counter), pa.binary()), "class": pa.array([k] * len(counter), pa.int32()),
                    "n": pa.array(counter.values() if k >= 0 else [0] * len(counter), pa.int64())})
            held.clear()

        for batch in batches:
            for text, k in zip(batch["text"].to_pylist(), batch["class"].to_pylist(), strict=True):
                held.setdefault(-1 if k is None else k, Counter()).update(text.lower().split())
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from flush()
        yield from flush()

    per_class = [F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)).alias(f"c{k}") for k in range(classes)]
    return (docs.mapInArrow(count, "word binary, class int, n long").groupBy("word").agg(F.sum("n").alias("total"), *per_class)
            .select("word", "total", F.array(*(f"c{k}" for k in range(classes))).alias("counts")))


def weigh_pieces(words: DataFrame, vocabulary: bytes) -> Pieces:
    """Probabilities of the vocabulary's pieces, from how it cuts each distinct training word once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, counter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary), Counter()
        for batch in batches:
            texts = [w.decode(errors="replace") for w in batch["word"].to_pylist()]
            for ids in coder.encode(texts, num_threads=1):
                counter.update(ids)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(counter), pa.int32()),
                                          "n": pa.array(list(counter.values()), pa.int64())})

    coder = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    seen = words.filter("total > 0").select("word").mapInArrow(cut, "piece int, n long")
    counts = {r["piece"]: r["n"] for r in seen.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    size = coder.get_piece_size()
    whole = sum(counts.values()) + 0.1 * size
    score = lambda i: log((counts.get(i, 0) + 0.1) / whole)
    usual = [i for i in range(size) if not (coder.is_control(i) or coder.is_unknown(i) or coder.is_byte(i))]
    scores = {coder.id_to_piece(i): score(i) for i in usual}
    spelled = [score(i) for i in range(size) if coder.is_byte(i)] or [log(0.1 / whole)]
    return Pieces(scores, max(map(len, scores), default=1), min(spelled))


@dataclass
class WordModel:
    """Counts that turn a word's numbers into its log10 probability in each class, and into the plain baseline."""

    tokens: int
    distinct: int
    discount: float
    class_tokens: np.ndarray
    class_distinct: np.ndarray
    class_texts: np.ndarray

    def table(self, total: np.ndarray, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Columns: known, baseline, the pieces alone, then one per class.

        ``spelled`` is the log probability of the paths of pieces; minus infinity
        for a token that pieces cannot spell, which gets no share of their mass.
        """
        d, some = self.discount, max(self.tokens, 1)
        anywhere = np.maximum(total - d, 0) / some + (d * self.distinct / some if self.tokens else 1.0) * np.exp(spelled)
        size = np.maximum(self.class_tokens, 1)
        here = np.maximum(counts - d, 0) / size + np.where(self.class_tokens > 0, d * self.class_distinct / size, 1.0) * anywhere[:, None]
        base = np.log10((total + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        return np.column_stack([total > 0, base, np.where(np.isfinite(spelled), spelled, 0) / log(10), np.log10(np.maximum(here, 1e-300))])


def fit_model(words: DataFrame, texts: np.ndarray) -> WordModel:
    """Totals over the word counts; ``texts`` holds the training texts per class, whose ends count as tokens."""
    k = len(texts)
    row = words.agg(
        F.sum("total"), F.count_if(F.col("total") > 0), F.count_if(F.col("total") == 1), F.count_if(F.col("total") == 2),
        *(F.sum(F.col("counts")[i]) for i in range(k)), *(F.count_if(F.col("counts")[i] > 0) for i in range(k))).first()
    values = np.array([v or 0 for v in row], dtype=np.int64)
    once, twice = int(values[2]), int(values[3])
    ended = int(texts.sum())
    return WordModel(int(values[0]) + ended, int(values[1]) + (ended > 0), once / (once + 2 * twice) if once else 0.5,
                     values[4:4 + k] + texts, values[4 + k:] + (texts > 0), texts)


def common_words(words: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words: all those from the least count on that leaves no more."""
    step = F.floor(F.log2("total") * 8)
    last, held = None, 0
    for r in (words.filter("total > 0").groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("step")).collect()):
        held += r["n"]
        if held > most:
            break
        last = r["step"]
    return words.filter((F.col("total") > 0) & (step >= F.lit(last))) if last is not None else words.limit(0)


def lattice_scores(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text",
                   group: str = "lang", train: str = "train", classes: int = 8) -> DataFrame:
    """Score every text with a model of the rows where ``train`` is true.

    Columns: ``key``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (plain word frequencies), ``score``
    (log10 probability under the model) and ``pieces_score`` (that of the
    words under the paths of pieces alone).  Over all words and the end of a
    text the model's probabilities add up to 1.  ``group`` names the class of a
    training text and is not used for scoring; all but the ``classes - 1``
    largest ones, and null, count as one.  A null text is empty and has only its end.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), text_bytes(F.col(text)).alias("text"),
                       F.coalesce(F.col(group).cast("string"), F.lit("")).alias("group"),
                       F.coalesce(F.col(train), F.lit(False)).alias("train"))
    sizes = rows.filter("train").groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    largest = [r["group"] for r in sizes.orderBy(F.desc("n"), "group").limit(classes - 1).collect()]
    number = F.coalesce(*(F.when(F.col("group") == g, i) for i, g in enumerate(largest)), F.lit(len(largest)))
    texts = np.zeros(len(largest) + 1, dtype=np.int64)
    for r in sizes.groupBy(number.alias("k")).agg(F.sum("n").alias("n")).collect():
        texts[r["k"]] = r["n"]
    if not texts[-1]:
        texts = texts[:max(1, len(largest))]

    classed = rows.select("text", F.when(F.col("train"), number).cast("int").alias("class"))
    counted = stored(count_words(classed, len(texts)), "word-counts")
    model, pieces = fit_model(counted, texts), weigh_pieces(counted, vocabulary)

    def table_of(batch: pa.RecordBatch | pa.Table, total: str, counts: str, word: str) -> np.ndarray:
        column = lambda c: batch[c].combine_chunks() if isinstance(batch, pa.Table) else batch[c]
        spelled = np.array([pieces.log_marginal(w.decode(errors="replace")) for w in batch[word].to_pylist()])
        held = column(counts).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(texts))
        return model.table(column(total).to_numpy(zero_copy_only=False), held, spelled)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = table_of(batch, "total", "counts", "word").astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["word"], *(pa.array(v) for v in values.T)], names=["word", *names])

    names = ["known", "base", "pieces", *(f"p{k}" for k in range(len(texts)))]
    common = common_words(counted, COMMON_WORDS).toArrow()
    ends = model.table(np.array([texts.sum()]), texts[None, :], np.array([-np.inf]))
    shared = spark.sparkContext.broadcast((
        [*common["word"].to_pylist(), END],
        np.vstack([table_of(common, "total", "counts", "word"), ends]) if common.num_rows else ends))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = shared.value
        place = {w: i for i, w in enumerate(words)}
        for batch in batches:
            sums, tokens, rare = np.zeros((batch.num_rows, len(names))), [], []
            for row, body in enumerate(batch["text"].to_pylist()):
                counter = Counter(body.lower().split())
                counter[END] = 1
                at = np.fromiter((place.get(w, -1) for w in counter), dtype=np.int64, count=len(counter))
                times = np.fromiter(counter.values(), dtype=np.int64, count=len(counter))
                sums[row] = times[at >= 0] @ values[at[at >= 0]]
                tokens.append(int(times.sum()))
                rare.append([{"word": w, "n": n} for (w, n), i in zip(counter.items(), at.tolist(), strict=True) if i < 0])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["key"], pa.array(tokens, pa.int64()), *(pa.array(s) for s in sums.T),
                 pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())])))],
                names=["row", "key", "n_tokens", *names, "rare"])

    kind = dict(docs.dtypes)[key]
    doubles = ", ".join(f"{c} double" for c in names)
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "key", "text")
    parts = stored(numbered.mapInArrow(
        score, f"row long, key {kind}, n_tokens long, {doubles}, rare array<struct<word: binary, n: int>>"), "text-scores")
    rare_words = counted.join(common_words(counted, COMMON_WORDS).select("word"), "word", "left_anti")
    looked_up = rare_words.mapInArrow(look_up, "word binary, " + doubles.replace("double", "float"))
    found = (parts.select("row", F.explode("rare").alias("w")).select("row", "w.word", "w.n").join(looked_up, "word")
             .groupBy("row").agg(*(F.sum(F.col(c).cast("double") * F.col("n")).alias("r_" + c) for c in names)))
    whole = parts.drop("rare").join(found, "row", "left").select(
        "key", "n_tokens", *((F.col(c) + F.coalesce("r_" + c, F.lit(0.0))).alias(c) for c in names))
    prior = np.log10(np.maximum(texts, 0.5) / max(1, texts.sum()))
    joint = [F.col(f"p{k}") + F.lit(float(p)) for k, p in enumerate(prior)]
    best = F.greatest(*joint) if len(joint) > 1 else joint[0]
    return whole.select(
        F.col("key").alias(key), "n_tokens", F.round("known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        (best + F.log10(sum((F.pow(F.lit(10.0), c - best) for c in joint), F.lit(0.0)))).alias("score"),
        F.col("pieces").alias("pieces_score"))


def document_likelihood(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Likelihood of every document, learnt from the documents outside the held-out fifth.

    ``vocabulary`` names a sentencepiece model; by default the one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    held_out = remainder(F.col("doc_id"), 5) == 1
    docs = read_table(spark, tables_dir, "documents").withColumn("train", ~held_out)
    return lattice_scores(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                              "base_score", "score", "pieces_score")
