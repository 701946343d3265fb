"""Near-duplicate groups by one-permutation hashing, banded buckets and star-shaped comparisons.

One hash of every n-gram serves all positions of a document's signature: the
hash range is cut into bins, and a bin keeps its smallest n-gram.  A bin
without n-grams borrows from the first filled bin of its own random order
(optimal densification), so short texts have full signatures too.

Documents whose signatures agree on a whole band share a bucket.  A bucket is
not expanded into pairs: its first document is the centre of a star, and the
others are compared with it alone, on their full sets.  What the star leaves
out asks again: every member not linked to the centre is compared with all
members that it is not linked to yet, so no link inside a bucket is lost.
Large buckets are dealt out in parts of bounded size, each with a copy of the
documents that ask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.near_copies import MIXERS, WordHashes, shingles
from lakeworks.llm.text import stored, text_bytes
from lakeworks.session import materialize, read_table

#: 32 bands of 4 bins: a pair at a similarity of 0.8 misses all bands less than once in ten million times.
BAND_ROWS = 4
BINS = 128
BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
#: Row i lists all bins in the order in which an empty bin i looks for a filled one.
PROBES = np.argsort(np.random.default_rng(41).random((BINS, BINS)), axis=1)

#: Documents and n-grams that one task compares at once.
PART_DOCUMENTS = 1_024
PART_GRAMS = 1_000_000


def signature(grams: np.ndarray) -> np.ndarray:
    """Smallest n-gram of each bin (``grams`` is sorted and not empty); empty bins borrow."""
    start = np.searchsorted(grams, BIN_STARTS)
    filled = start < np.append(start[1:], len(grams))
    lender = PROBES[np.arange(BINS), filled[PROBES].argmax(axis=1)]
    return grams[start[np.where(filled, np.arange(BINS), lender)]]


def bucket_keys(grams: np.ndarray) -> np.ndarray:
    """One bucket per band: its number mixed with its part of the signature."""
    bands = signature(grams).reshape(-1, BAND_ROWS)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = (key ^ (key >> np.uint64(30))) * MIXERS[i] + bands[:, i]
    return (key ^ (key >> np.uint64(32))).view(np.int64)


def star_links(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the documents that ask and the others of one part.

    Documents that are linked already, directly or through others, are not compared.
    """
    asks = rows["asks"].to_numpy()
    node, label = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
    hashes = WordHashes()
    sets = [shingles(text, width, hashes) for text in rows["text"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    found = []
    for centre in np.flatnonzero(asks):
        size = sizes[centre]
        near = ~asks & (label != label[centre])
        near &= 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
        others = np.flatnonzero(near)
        if not len(others):
            continue
        grams = np.concatenate([sets[i] for i in others])
        at = np.minimum(np.searchsorted(sets[centre], grams), size - 1)
        starts = np.append(0, np.cumsum(sizes[others])[:-1])
        shared = np.add.reduceat((sets[centre][at] == grams).astype(np.int64), starts)
        linked = others[100 * shared >= percent * (size + sizes[others] - shared)]
        found += [(node[centre], node[i]) for i in linked]
        label[np.isin(label, label[linked])] = label[centre]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def compared(texts: DataFrame, seats: DataFrame, width: int, percent: int) -> DataFrame:
    """Links found in ``seats`` (``bucket``, ``node``, ``component``, ``asks``) of the documents ``texts``.

    A bucket is dealt out over (asking, asked) parts; every document that asks
    meets every member of its bucket in exactly one of them.
    """
    def parts(rows: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(rows) / PART_DOCUMENTS, F.sum(F.when(rows, F.col("n"))) / PART_GRAMS)).cast("int")

    sizes = (seats.groupBy("bucket").agg(parts(F.col("asks")).alias("asking"), parts(F.lit(True)).alias("asked"))
             .filter("asking > 0"))
    placed = seats.join(sizes, "bucket")
    spread = F.xxhash64("node", "bucket")
    every = [F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("asking", "asked")]
    own = [F.pmod(spread, F.col(c)).cast("int") for c in ("asking", "asked")]
    dealt = placed.select("bucket", "node", "component", F.lit(False).alias("asks"), every[0].alias("i"), own[1].alias("j")) \
        .unionByName(placed.filter("asks").select("bucket", "node", "component", "asks", own[0].alias("i"), every[1].alias("j")))
    return (texts.join(dealt, "node").groupBy("bucket", "i", "j")
            .applyInArrow(lambda rows: star_links(rows, width, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents link when their sets of distinct ``width``-word sequences have
    an intersection of at least ``percent`` percent of their union; a shorter
    text is one sequence.  ``component_id`` is the smallest key reachable by
    links, and ``kept`` marks the documents that carry it.

    Null and empty texts link with nothing and are kept.  Rows without a key
    link with nothing, have a null component and are kept.  Rows may share a
    key: each is linked by its own text, and those with the smallest key of
    their group are all kept.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(body, width, hashes) for body in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "mark": batch["mark"], "n": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "buckets": pa.array([bucket_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    bodies = docs.select(F.col(key).cast("long").alias("id"), text_bytes(F.col(text)).alias("text")) \
        .withColumn("mark", F.xxhash64("text"))
    signed = stored(bodies.mapInArrow(sign, "id long, mark long, n long, same binary, buckets array<long>"), "signatures")
    # Equal sets are one node; nodes are numbered by their smallest document.
    sets = stored(signed.filter("n > 0 and id is not null").groupBy("same").agg(F.min(F.struct("id", "mark", "n", "buckets")).alias("r"))
                  .select("same", "r.*").orderBy("id", "same").withColumn("node", F.monotonically_increasing_id()), "sets")
    texts = bodies.join(sets.select("id", "mark", "node", "n"), ["id", "mark"]).select("node", "text")

    placed = sets.select("node", "n", F.explode("buckets").alias("bucket"))
    # Buckets with the same members are looked at once.
    shared = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"),
                                           F.min("node").alias("centre")).filter("members > 1")
              .groupBy("members", "who", "centre").agg(F.min("bucket").alias("bucket")).drop("who"))
    members = stored(placed.join(shared, "bucket"), "buckets")

    stars = members.select(F.col("centre").alias("bucket"), "node", "n", F.col("node").alias("component"),
                           (F.col("node") == F.col("centre")).alias("asks")).distinct()
    first = connected_components(compared(texts, stars, width, percent))

    joined = members.filter("members > 2").join(first, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    torn = joined.groupBy("bucket").agg(F.min_by("component", "node").alias("main"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).filter("low <> high").select("bucket", "main")
    rest = joined.join(torn, "bucket").select("bucket", "node", "n", "component", (F.col("component") != F.col("main")).alias("asks"))
    later = compared(texts, materialize(rest), width, percent)
    links = first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(later)

    named = sets.select(F.col("node").alias("component"), F.col("id").alias("least"))
    heads = sets.select("same", "node").join(connected_components(links), "node", "left") \
        .withColumn("component", F.coalesce("component", "node")).join(named, "component").select("same", "least")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return signed.join(heads, "same", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size, component and verdict of every document, on four-word sequences."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
