"""Near copies: documents whose word n-grams overlap by a given share, linked by signature trees.

Documents with equal n-gram sets are one from the start.  The others meet in
blocks: two documents share a block if the smallest of their n-grams under
four random orders agree, and enough blocks are drawn that a linked pair
misses all of them less than once in ten million times.

Inside a block the documents form a signature tree.  A node holds the bits
of all n-grams below it and the range of their set sizes.  Two nodes are
compared by the most n-grams that any two documents below them can share;
only pairs that could reach the wanted overlap are opened, down to single
documents, whose sets are then compared exactly.  A pair is looked at in the
first block it shares, and not at all if it is already linked through others.

Large blocks are cut into chunks of bounded size.  Each chunk is compared with
itself and with the first chunk, which links nearly all of a large group of
copies.  What is left outside the largest component of its block is then
compared with the whole block, so no link is lost and the work grows with the
size of a group and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.text import text_bytes
from lakeworks.session import materialize, read_table

ROWS = 4
CHUNK = 1_024
FAN_OUT = 16
MEMO_WORDS = 300_000
PAIRS_AT_ONCE = 1 << 15
SLICE = 1 << 14
#: Word sequences sent on in one batch, in bytes.
SEAT_BYTES = 32 << 20
MIXERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


class WordHashes(dict):
    """64-bit hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word sequences; a shorter text is one sequence."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIXERS[i % 4] + values[i:i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIXERS[0]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def block_count(percent: int) -> int:
    """Blocks per document for which a pair at the threshold misses all with a chance below 1e-7."""
    return ceil(log(1e-7) / log(1 - min(percent / 100, 0.999) ** ROWS))


def block_keys(grams: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One key per block: the smallest n-grams under ``ROWS`` orders, mixed."""
    least = np.full(len(orders), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(grams), SLICE):
        least = np.minimum(least, (grams[None, start:start + SLICE] * orders[:, None]).min(axis=1))
    parts = least.reshape(-1, ROWS)
    key = np.arange(len(parts), dtype=np.uint64)
    for i in range(ROWS):
        key = (key ^ (key >> np.uint64(31))) * MIXERS[i] + parts[:, i]
    return (key ^ (key >> np.uint64(32))).view(np.int64)


class SignatureTree:
    """Levels of nodes over documents in order of side and size; ``FAN_OUT`` nodes share a parent.

    If there are two sides, only pairs of documents of different sides are wanted.
    """

    def __init__(self, sets: list[np.ndarray], side: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(8 * sizes.max())), 9, 14))
        maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
        for row, grams in zip(maps, sets, strict=True):
            flags = np.zeros(bits, dtype=bool)
            flags[(grams >> np.uint64(64 - 14)) & np.uint64(bits - 1)] = True
            row[:] = np.packbits(flags)
        bitmap = maps.view(np.uint64)
        excess = sizes - np.bitwise_count(bitmap).sum(axis=1)
        self.levels = [(bitmap, sizes, sizes, excess)]
        self.sides = [(side, side)]
        self.across = side[0] != side[-1]
        while len(self.levels[-1][0]) > FAN_OUT:
            bitmap, low, high, excess = self.levels[-1]
            cuts = np.arange(0, len(bitmap), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bitmap, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(excess, cuts)))
            self.sides.append((np.minimum.reduceat(self.sides[-1][0], cuts), np.maximum.reduceat(self.sides[-1][1], cuts)))

    def pairs(self, percent: int) -> Iterator[np.ndarray]:
        """Pairs of documents (first before second) whose overlap could reach ``percent``, a batch at a time."""
        top = len(self.levels) - 1
        first, second = np.triu_indices(len(self.levels[top][0]), k=0 if top else 1)
        yield from self._open(top, first, second, percent)

    def _open(self, level: int, first: np.ndarray, second: np.ndarray, percent: int) -> Iterator[np.ndarray]:
        bitmap, low, high, excess = self.levels[level]
        if self.across:
            apart = self.sides[level][0][first] != self.sides[level][1][second]
            first, second = first[apart], second[apart]
        for start in range(0, len(first), PAIRS_AT_ONCE // FAN_OUT):
            a, b = first[start:start + PAIRS_AT_ONCE // FAN_OUT], second[start:start + PAIRS_AT_ONCE // FAN_OUT]
            # |A and B| must reach percent / (100 + percent) of |A| + |B|.
            most = np.minimum(high[a], high[b])
            near = (100 + percent) * most >= percent * (low[a] + low[b])
            near &= 100 * high[a] >= percent * low[b]
            a, b, most = a[near], b[near], most[near]
            shared = np.bitwise_count(bitmap[a] & bitmap[b]).sum(axis=1, dtype=np.int64) + np.minimum(excess[a], excess[b])
            close = (100 + percent) * np.minimum(most, shared) >= percent * (low[a] + low[b])
            a, b = a[close], b[close]
            if not len(a):
                continue
            if not level:
                yield np.column_stack([a, b])
                continue
            steps = np.arange(FAN_OUT)
            below = len(self.levels[level - 1][0])
            c = np.repeat(a[:, None] * FAN_OUT + steps, FAN_OUT, axis=1).ravel()
            d = np.tile(b[:, None] * FAN_OUT + steps, (1, FAN_OUT)).ravel()
            real = (c < below) & (d < below) & ((c < d) if level == 1 else (c <= d))
            yield from self._open(level - 1, c[real], d[real], percent)


def linked_pairs(rows: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Pairs of ``known`` components that linked documents of one group join.

    Documents of one component are not compared, nor are those of one side if there are two.
    """
    table = rows.to_pydict()
    sets = [np.frombuffer(g, dtype=np.uint64) for g in table["grams"]]
    order = sorted(range(len(sets)), key=lambda i: (table["side"][i], len(sets[i]), table["keys"][i], table["node"][i]))
    sets, known = [sets[i] for i in order], [table["known"][i] for i in order]
    keys, side = np.array([table["keys"][i] for i in order]), np.array([table["side"][i] for i in order])
    band = table["band"][0]
    first: dict[int, int] = {}
    root = [first.setdefault(component, i) for i, component in enumerate(known)]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found = []
    for pairs in SignatureTree(sets, side).pairs(percent) if len(first) > 1 else ():
        if band:
            pairs = pairs[~(keys[pairs[:, 0], :band] == keys[pairs[:, 1], :band]).any(axis=1)]
        for a, b in pairs.tolist():
            if top(a) != top(b):
                shared = len(sets[a]) + len(sets[b]) - len(np.union1d(sets[a], sets[b]))
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    root[top(a)] = top(b)
                    found.append((known[a], known[b]))
    return found


def near_copies(docs: DataFrame, width: int = 4, percent: int = 85, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest key reachable by links) of every document.

    Documents link when their sets of distinct ``width``-word sequences have
    an intersection of at least ``percent`` percent of their union.  Null and
    empty texts link with nothing.  ``key`` must be an integer column; rows
    without a key link with nothing either and have a null component.  Rows
    that share a key count as one document that has the links of all of them.
    """
    rng = np.random.default_rng(23)
    orders = rng.integers(0, 1 << 63, block_count(percent) * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, same, keys = [], [], []
            for body in batch["text"].to_pylist():
                grams = shingles(body, width, hashes)
                sizes.append(len(grams))
                same.append(xxhash.xxh3_128_digest(grams.tobytes()))
                keys.append(block_keys(grams, orders) if len(grams) else None)
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "n": pa.array(sizes, pa.int64()),
                                              "same": pa.array(same, pa.binary()),
                                              "keys": pa.array(keys, pa.list_(pa.int64()))})

    bodies = docs.select(F.col(key).cast("long").alias("node"), text_bytes(F.col(text)).alias("text"))
    signed = materialize(bodies.mapInArrow(sign, "node long, n long, same binary, keys array<long>"))
    sets = materialize(signed.filter("n > 0 and node is not null").groupBy("same")
                       .agg(F.min(F.struct("node", "keys")).alias("r")).select("same", "r.*"))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            packed = pa.array([shingles(t, width, hashes).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            for start in range(0, len(packed), 256):
                part, grams = batch.slice(start, 256), packed.slice(start, 256)
                rows, seats = part["seats"].value_parent_indices(), part["seats"].flatten()
                held = np.cumsum(pc.binary_length(grams).take(rows).to_numpy(), dtype=np.int64) // SEAT_BYTES
                for low, high in pairwise([0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(rows)]):
                    some = rows.slice(low, high - low)
                    yield pa.RecordBatch.from_arrays(
                        [*(part[c].take(some) for c in ("node", "known", "keys")), grams.take(some),
                         *seats.slice(low, high - low).flatten()],
                        names=["node", "known", "keys", "grams", "band", "block", "left", "right", "side"])

    def join_group(rows: pa.Table) -> pa.Table:
        found = linked_pairs(rows, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    def joined(seats: DataFrame) -> DataFrame:
        """Components of ``known`` over the documents that sit in one group (band, block, left, right)."""
        places = seats.groupBy("node", "known").agg(
            F.collect_list(F.struct("band", "block", "left", "right", "side")).alias("seats"))
        members = (bodies.join(places.join(sets.select("node", "keys"), "node"), "node")
                   .select("node", "known", "keys", "text", "seats")
                   .mapInArrow(seat, "node long, known long, keys array<long>, grams binary, band int, block long, "
                                     "left int, right int, side int"))
        return connected_components(members.groupBy("band", "block", "left", "right").applyInArrow(join_group, "a long, b long"))

    placed = sets.select("node", F.posexplode("keys").alias("band", "block"))
    blocks = materialize(
        placed.groupBy("band", "block")
        .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("low"))
        .filter("members > 1").groupBy("members", "who", "low").agg(F.min(F.struct("band", "block")).alias("b"))
        .select("b.*", F.ceil(F.col("members") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("node", "block"), "chunks").cast("int")

    # Every chunk with itself and with the first one.
    others = F.when(F.col("chunk") == 0, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(F.lit(0), "chunk"))
    near = (placed.join(blocks, ["band", "block"]).withColumn("chunk", chunk).withColumn("other", F.explode(others))
            .select("node", F.col("node").alias("known"), "band", "block", F.least("chunk", "other").alias("left"),
                    F.greatest("chunk", "other").alias("right"), (F.col("chunk") > F.col("other")).cast("int").alias("side")))
    parts = joined(near)

    # In blocks of more than two chunks, what is outside the largest component with all the others.
    wide = (placed.join(blocks.filter("chunks > 2"), ["band", "block"]).join(parts, "node", "left")
            .select("node", F.coalesce("component", "node").alias("known"), "band", "block", "chunks", chunk.alias("chunk")))
    split = (wide.groupBy("band", "block", "known").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("band", "block").agg(F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("members"))
             .select("band", "block", F.col("main.known").alias("main"),
                     F.ceil((F.col("members") - F.col("main.n")) / CHUNK).cast("int").alias("heaps")).filter("heaps > 0"))
    rest = materialize(wide.join(split, ["band", "block"]))
    heads = sets.select("same", "node").join(parts, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component"))
    if not rest.isEmpty():
        heap = F.pmod(F.xxhash64("block", "node"), "heaps").cast("int")
        apart = rest.filter("known <> main").select(
            "node", "known", "band", "block", heap.alias("left"),
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("right"), F.lit(1).alias("side"))
        everyone = rest.select("node", "known", "band", "block", F.explode(F.sequence(F.lit(0), F.col("heaps") - 1)).alias("left"),
                               F.col("chunk").alias("right"), F.lit(0).alias("side"))
        merged = joined(apart.unionByName(everyone)).select(F.col("node").alias("component"), F.col("component").alias("whole"))
        heads = heads.join(merged, "component", "left").select("same", F.coalesce("whole", "component").alias("component"))
    return signed.join(heads, "same", "left").select(
        F.col("node").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNotNull(), F.coalesce("component", "node")).alias("component_id"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and component of near copies for every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all columns.

    Rows that share their id with another row all stay, so that no text is lost with its id.
    """
    extra = (near_copies(docs, width, percent).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("rows"))
             .filter("rows = 1 and first <> doc_id").select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
