"""Benchmark decontamination: documents that hold a benchmark item, up to a few edits.

By the q-gram lemma, a passage within ``k`` edits of an item of length ``m``
shares at least ``m - q + 1 - k * q`` of its q-grams, and their diagonals
(place in the document minus place in the item) spread over at most ``k``.
So shared q-grams are counted in overlapping bands of diagonals, and only
bands with enough of them are aligned.  Nothing within the budget is missed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.text import text_bytes
from lakeworks.session import read_table

#: Bytes in a q-gram: a 64-bit and a 32-bit number, mixed into one.
Q = 12
FILTER_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)
#: ASCII punctuation and white space; all of it separates words.
BREAKS = bytes.maketrans(bytes(c for c in range(128) if not chr(c).isalnum()), b" " * 66)
#: Texts are searched together up to this many bytes at a time.
SEARCH_BYTES = 4 << 20
#: Items aligned with their regions at once.
ALIGNED = 256


def plain(text: bytes) -> bytes:
    """Lower-case words with one space between them."""
    return b" ".join(text.lower().translate(BREAKS).split())


def aligned_edits(items: list[np.ndarray], regions: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each item into some part of its region; more than its ``most`` counts as ``most + 1``.

    Only the band of diagonals that can stay within the budget is filled in,
    for all pairs at once.  The items come in order of length.
    """
    sizes, room = np.array([len(i) for i in items]), np.array([len(r) for r in regions])[:, None]
    width = max(1, int((room[:, 0] - sizes + 2 * most).max()) + 1)
    letters = np.full((len(items), sizes[-1]), 257, dtype=np.int16)
    text = np.full((len(items), sizes[-1] + width), 256, dtype=np.int16)
    for n, (item, region) in enumerate(zip(items, regions, strict=True)):
        letters[n, :len(item)] = item
        text[n, most[n] + 1:most[n] + 1 + len(region)] = region
    steps, far = np.arange(width), most[:, None] + 1
    ends = steps - most[:, None]
    edits = np.where((ends >= 0) & (ends <= room), 0, far)
    for i in range(sizes[-1]):
        on = slice(int(np.searchsorted(sizes, i, side="right")), None)
        before, limit, end = edits[on], far[on], ends[on] + i + 1
        best = np.minimum(before + (text[on, i + 1:i + 1 + width] != letters[on, i:i + 1]),
                          np.hstack([before[:, 1:], limit]) + 1)
        best = np.where((end >= 0) & (end <= room[on]), best, limit)
        edits[on] = np.minimum(np.minimum.accumulate(best - steps, axis=1) + steps, limit)
        if (edits[on] == limit).all():
            break
    return edits.min(axis=1)


def grams_from(text: bytes, shift: int) -> np.ndarray:
    """Mixed q-grams at every eighth place from ``shift`` on."""
    count = (len(text) - shift - Q) // 8 + 1
    head = np.frombuffer(text, dtype="<u8", count=count, offset=shift)
    tail = np.frombuffer(text, dtype="<u4", count=2 * count - 1, offset=shift + 8)[::2]
    return (head ^ (tail * MIX)) * MIX


class LeakFinder:
    """Finds the items of a benchmark in texts, each within ``edit_share`` edits per character."""

    def __init__(self, items: list[bytes], edit_share: float):
        self.items = [np.frombuffer(i, dtype=np.uint8) for i in items]
        #: Items without a whole q-gram, by their number of words.
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for n, item in enumerate(items):
            if 0 < len(item) < Q:
                self.short.setdefault(item.count(b" ") + 1, {}).setdefault(item, []).append(n)
        sizes = np.array([len(i) for i in self.items], dtype=np.int64)
        self.budget = np.minimum((edit_share * sizes).astype(np.int64), np.maximum(sizes - Q, 0) // Q)
        self.least = sizes - Q + 1 - self.budget * Q
        grams, item_of, place = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, item in enumerate(self.items):
            for shift in range(min(8, len(item) - Q + 1)):
                grams.append(grams_from(item.tobytes(), shift))
                item_of.append(np.full(len(grams[-1]), n))
                place.append(np.arange(len(grams[-1])) * 8 + shift)
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item_of, self.place = np.concatenate(item_of)[order], np.concatenate(place)[order]
        self.grams, self.start = np.unique(every[order], return_index=True)
        self.start = np.append(self.start, len(every))
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return grams >> np.uint64(64 - FILTER_BITS)

    def shared(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` where a q-gram of the benchmark starts, and which q-gram it is."""
        places, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for shift in range(min(8, len(text) - Q + 1)):
            grams = grams_from(text, shift)
            maybe = np.flatnonzero(self.seen[self._slot(grams)])
            at = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
            sure = self.grams[at] == grams[maybe]
            places.append(maybe[sure] * 8 + shift)
            which.append(at[sure])
        return np.concatenate(places), np.concatenate(which)

    def regions(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of every part of ``text`` that shares enough q-grams with the item."""
        places, which = self.shared(text)
        times = self.start[which + 1] - self.start[which]
        entry = np.repeat(self.start[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item_of[entry]
        step = self.budget[item] + 1
        band = (np.repeat(places, times) - self.place[entry]) // step + 1
        bands = len(text) + 3
        key, count = np.unique(item * bands + band, return_counts=True)
        # A band reaches over two steps: its own count and that of the next step.
        nearby = np.concatenate([key, key - 1])
        both = np.unique(nearby)
        total = np.zeros(len(both), dtype=np.int64)
        np.add.at(total, np.searchsorted(both, nearby), np.concatenate([count, count]))
        enough = total >= self.least[np.minimum(both // bands, len(self.items) - 1)]
        for found in both[enough].tolist():
            n, band = divmod(found, bands)
            step = int(self.budget[n]) + 1
            start = (band - 1) * step
            yield n, max(0, start - step), start + 3 * step + len(self.items[n])

    def short_items(self, text: bytes) -> dict[int, int]:
        """Short items that stand in ``text`` as whole words, without edits."""
        words = plain(text).split() if self.short else []
        return {n: 0 for size, items in self.short.items() for i in range(len(words) - size + 1)
                for n in items.get(b" ".join(words[i:i + size]), ())}

    def align(self, pairs: dict[tuple[int, int, bytes], None], found: list[dict[int, int]]) -> None:
        """Enter the items that are within their budget of a region of a text; ``pairs`` has text, item and region."""
        order = sorted((p for p in pairs if found[p[0]].get(p[1]) != 0), key=lambda p: len(self.items[p[1]]))
        for start in range(0, len(order), ALIGNED):
            some = order[start:start + ALIGNED]
            budget = self.budget[[n for _, n, _ in some]]
            edits = aligned_edits([self.items[n] for _, n, _ in some],
                                  [np.frombuffer(region, dtype=np.uint8) for _, _, region in some], budget)
            for (text, n, _), least, most in zip(some, edits.tolist(), budget.tolist(), strict=True):
                if least <= most:
                    found[text][n] = min(least, found[text].get(n, least))

    def find(self, texts: list[bytes]) -> list[dict[int, int]]:
        """For each text the items in it and their fewest edits."""
        found = [self.short_items(text) for text in texts]
        if not len(self.grams):
            return found
        first = 0
        while first < len(texts):
            parts, size = [], 0
            while first + len(parts) < len(texts) and (not parts or size < SEARCH_BYTES):
                parts.append(plain(texts[first + len(parts)]))
                size += len(parts[-1]) + 1
            starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
            joined = b"\n".join(parts)
            unsure: dict[tuple[int, int, bytes], None] = {}
            for n, low, high in self.regions(joined):
                for part in range(int(np.searchsorted(starts, low, side="right")) - 1, len(parts)):
                    begin = int(starts[part])
                    if begin >= high:
                        break
                    region = parts[part][max(0, low - begin):high - begin]
                    if self.items[n].tobytes() in region:
                        found[first + part][n] = 0
                    elif self.budget[n] and len(region) >= len(self.items[n]) - self.budget[n]:
                        unsure[first + part, n, region] = None
                if len(unsure) >= 16 * ALIGNED:
                    self.align(unsure, found)
                    unsure.clear()
            self.align(unsure, found)
            first += len(parts)
        return found


def leak_finders(benchmark: DataFrame, edit_share: float, block_bytes: int, key: str,
                 text: str) -> Iterator[tuple[list, LeakFinder]]:
    """The benchmark in blocks of about ``block_bytes``, each with its ids, so that any size can be sent out."""
    items = benchmark.select(F.col(key).alias("key"), text_bytes(F.col(text)).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).toArrow()
        yield table["key"].to_pylist(), LeakFinder([plain(t) for t in table["text"].to_pylist()], edit_share)


def leaks(text: Column, finder: LeakFinder) -> Column:
    """Array of ``item`` (position in the finder's items) and ``edits`` for every item in the text."""
    @F.arrow_udf("array<struct<item: int, edits: int>>")
    def search(texts: pa.Array) -> pa.Array:
        found = finder.find(texts.to_pylist())
        return pa.array([[{"item": n, "edits": e} for n, e in sorted(f.items())] for f in found],
                        pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32())])))

    return search(text_bytes(text))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, block_bytes: int = 8 << 20,
                    key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """``key``, ``item_key`` and ``edits`` of every benchmark item found in a document.

    Case, punctuation and white space do not matter.  Null texts hold
    nothing.  Items of fewer than ``Q`` bytes must stand in the text as whole
    words, and those below twice that length allow no edit.
    """
    kind = dict(benchmark.dtypes)[item_key]
    result = None
    for ids, finder in leak_finders(benchmark, edit_share, block_bytes, item_key, item_text):
        names = F.from_json(F.lit(json.dumps([i if i is None else str(i) for i in ids])), "array<string>").cast(f"array<{kind}>")
        found = docs.select(F.col(key).alias("key"), F.explode(leaks(F.col(text), finder)).alias("leak"))
        part = found.select(F.col("key").alias(key), F.get(names, F.col("leak.item")).alias(item_key), "leak.edits")
        result = part if result is None else result.unionByName(part)
    return result


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, block_bytes: int = 8 << 20) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    for _, finder in leak_finders(benchmark, edit_share, block_bytes, "item_id", "text"):
        docs = docs.filter(F.size(leaks(F.col("text"), finder)) == 0)
    return docs
