"""Shared pieces of the text operators: texts as bytes, words, bounded samples of labelled rows."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import shared_dir

#: A run of letters in any script.
LETTERS = re.compile(r"[^\W\d_]+")

#: Words for SQL expressions: runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(text: Column) -> Column:
    """The text as UTF-8 bytes; a null text is empty.

    ``bytes.split()`` then cuts at ASCII white space only and
    ``bytes.lower()`` lowers A-Z only, both in one pass of compiled code.
    """
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def remainder(key: Column, modulus: int) -> Column:
    """Stable split of rows: CRC-32 of the key written as text, modulo ``modulus``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def bounded_rows(rows: DataFrame, key: str, most: int, seed: int = 7) -> DataFrame:
    """At most ``most`` rows, the same ones on every run, spread evenly over the keys.

    A first count turns the bound into a share of the hash range, so no task
    has to gather more than about ``most`` rows however large the table is.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    share = min(1.0, 1.2 * most / max(1, rows.count()) + 1e-9)
    near = rows.filter(F.abs(order / F.lit(2.0 ** 63)) <= F.lit(share))
    return near.orderBy(order, key).limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of at most ``most`` labelled rows, as ``key``, ``text``, ``label``.

    Only the chosen ids are broadcast, and ``most`` bounds them.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    chosen = bounded_rows(known, "key", most)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "key")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet under a new shared folder and read them back.

    For intermediate tables too large for ``checkpoint()``, which does not compress.
    """
    folder = f"{shared_dir(rows.sparkSession)}/lakeworks/{name}-{uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
