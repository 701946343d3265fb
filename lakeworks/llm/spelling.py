"""Spelling variants: words one letter apart, each hung on its most frequent neighbour.

Every word is a path in a trie and, read from its end, a path in a second
one.  The nodes of both are numbered, so a word without its i-th letter is a
pair of integers: the node before the letter and the reversed node behind
it.  Words that share such a pair differ in that one letter; a word that is
itself split at such a pair lacks it.  One grouping of integer pairs thus
finds all neighbours, with no word compared with another and no bound on
their length.

A node's number mixes its parent's number with the letter, so equal prefixes
get equal 64-bit numbers in every task without a shared dictionary.  A
vocabulary of a billion words has less than one false pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.text import stored
from lakeworks.session import materialize

#: Latin-1 bytes as lower-case A-Z, the letters U+00C0 to U+00FF as they are, and blanks for all else.
LETTERS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
COUNTS_AT_ONCE = 300_000
WORDS_AT_ONCE = 20_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> bytes:
    """The text with one byte per character: letters of words, A-Z lower-cased, and blanks."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def word_counts(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters with ``letters`` or more that occurs ``least`` times or more.

    Null and empty texts have no words.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= letters]
        return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.string()),
                                           "n": pa.array([n for _, n in found], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for body in batch["text"].to_pylist():
                counts.update(letter_runs(body).split())
                if len(counts) > COUNTS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def node_numbers(letters: np.ndarray, start: np.ndarray, size: np.ndarray, step: int) -> np.ndarray:
    """Trie nodes on the way of all words, from the root on: ``size + 1`` each, one after the other.

    ``start`` is the place of each word's first letter to read; ``step`` is 1, or -1 to read backwards.
    """
    longest_first = np.argsort(-size, kind="stable")
    ordered = -size[longest_first]
    out = np.zeros(int(size.sum()) + len(size), dtype=np.uint64)
    root = np.cumsum(size + 1) - size - 1
    for i in range(int(size.max(initial=0))):
        words = longest_first[:np.searchsorted(ordered, -i)]
        node = out[root[words] + i]
        out[root[words] + i + 1] = (node ^ (node >> np.uint64(29))) * MIX + letters[start[words] + step * i]
    return out


def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each word (``id``, ``word``, ``n``) as pairs of nodes, with a letter left out or between letters.

    ``first`` marks a left-out letter that opens a run of equal ones: leaving out any other of the run gives the same word.
    """
    for whole_batch in batches:
        for at in range(0, whole_batch.num_rows, WORDS_AT_ONCE):
            batch = whole_batch.slice(at, WORDS_AT_ONCE)
            words = batch["word"].to_pylist()
            letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
            size = np.array([len(w) for w in words], dtype=np.int64)
            start = np.cumsum(size) - size
            ahead = node_numbers(letters, start, size, 1)
            behind = node_numbers(letters, start + size - 1, size, -1)
            root = start + np.arange(len(size))
            for between in (0, 1):
                # Places 0 to size - 1 leave a letter out, places 0 to size lie between letters.
                word = np.repeat(np.arange(len(size)), size + between)
                place = np.arange(len(word)) - np.repeat(np.cumsum(size + between) - size - between, size + between)
                letter = start[word] + place
                first = np.zeros(len(word), bool) if between else (place == 0) | (letters[letter] != letters[letter - 1])
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].take(pa.array(word)), "n": batch["n"].take(pa.array(word)),
                    "before": ahead[root[word] + place].view(np.int64),
                    "behind": behind[root[word] + size[word] - place - 1 + between].view(np.int64),
                    "whole": np.full(len(word), bool(between)), "first": first})


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (``less``: minus its count, ``id``) of each word that has neighbours.

    ``words`` has ``id``, ``word`` and ``n``.  Neighbours differ by exactly one
    inserted, deleted or replaced letter; ``best`` has the largest count, then
    the smallest id.  Words that share a pair differ in one letter only, so a
    pair has at most as many members as the alphabet has letters.
    """
    places = stored(words.mapInArrow(split_words, "id long, n long, before long, behind long, whole boolean, first boolean"),
                    "word-places")
    pair = ["before", "behind"]
    met = (places.groupBy(*pair).agg(F.count_if(~F.col("whole")).alias("lacking"), F.bool_or("whole").alias("is_word"),
                                     F.bool_or("first").alias("opens")).filter("lacking > 1 or (is_word and opens)").select(*pair))
    member = F.struct((-F.col("n")).alias("less"), "id", "whole", "first")
    groups = places.join(met, pair).groupBy(*pair).agg(F.sort_array(F.collect_list(member)).alias("members"))
    one = groups.select("members", F.explode("members").alias("one"))
    near = F.filter("members", lambda x: (x["id"] != F.col("one.id")) & F.when(F.col("one.whole"), x["first"])
                    .when(x["whole"], F.col("one.first")).otherwise(True))
    return (one.select(F.col("one.id").alias("id"), near.alias("near")).filter(F.size("near") > 0)
            .groupBy("id").agg(F.sum(F.size("near")).alias("n_near"),
                               F.min(F.struct(F.col("near")[0]["less"].alias("less"), F.col("near")[0]["id"].alias("id"))).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the end of the way from form to form, for each row of ``forms`` (``id``, ``root``).

    Each pass doubles the length of the way, so a few passes do.
    """
    while True:
        further = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
        forms = materialize(forms.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        if forms.filter("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of ``counts`` (``word``, ``n``).

    A word's form is its most frequent neighbour (ties: the smallest by code
    point) if that occurs at least ``ratio`` times as often, else null;
    ``ratio`` must be above 1.  ``root`` follows the forms to the last one and
    is the word itself if it has none.  Null words are left out; counts of a
    repeated word add up.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    summed = counts.dropna(subset=["word", "n"]).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    # Ids follow the order of the words.
    words = stored(summed.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = materialize(near_words(words))
    hung = words.join(near, "id").filter(-F.col("best.less") >= ratio * F.col("n")).select("id", F.col("best.id").alias("form_id"))
    roots = last_forms(hung.withColumnRenamed("form_id", "root"))
    form = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = words.select(F.col("id").alias("root_id"), F.col("word").alias("last"))
    return (words.join(near.select("id", "n_near"), "id", "left").join(hung, "id", "left").join(form, "form_id", "left")
            .join(roots.withColumnRenamed("root", "root_id"), "id", "left").join(root, "root_id", "left")
            .select("word", "form", F.coalesce("last", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    "form_n"))
