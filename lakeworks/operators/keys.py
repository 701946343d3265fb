"""Surrogate keys, upserts and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import materialize


def surrogate_key(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add a unique integer column without moving rows between tasks.

    Each task numbers its own rows after its partition id, so keys are unique
    but not dense.  ``start`` offsets them, e.g. past the current maximum of a
    table being appended to.  Write the result before reading it twice: a
    recomputation may number rows differently.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(name), *df.columns)


def dense_surrogate_key(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive integer keys ``start, start + 1, ...`` without moving rows between tasks.

    The rows are first materialised in the shared checkpoint folder, so every
    later pass sees the same partitions in the same order.  Each partition's
    row count gives its offset (a running sum over one row per partition,
    broadcast back), and a row's key is its partition offset plus its
    position inside the partition.  Useful to continue a table's keys past
    its current maximum.
    """
    stable = materialize(df)
    local_bits = (1 << 33) - 1
    numbered = stable.select(F.spark_partition_id().alias("__p"),
                             F.monotonically_increasing_id().bitwiseAND(F.lit(local_bits)).alias("__i"), "*")
    counts = numbered.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__o"))
    keyed = numbered.join(F.broadcast(offsets), "__p")
    return keyed.select((F.col("__o") + F.col("__i") + F.lit(start)).alias(name), *df.columns)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that is last in ``order``.

    Implemented as ``max(struct(order..., values...))`` per key, an ordinary
    aggregate with a map-side partial step, so a key holding a third of all
    rows is reduced inside each task before anything is shuffled.
    """
    values = list(value_cols) if value_cols is not None else [c for c in df.columns
                                                              if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    best = df.groupBy(*key).agg(F.max(packed).alias("__best"))
    return best.select(*key, *[F.col("__best")[c].alias(c) for c in list(order) + values])


def dedupe_by_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key, chosen by ``order`` (the first row wins), all columns kept."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(cols)],
                      *[F.col(c) for c in df.columns])
    best = df.groupBy(*key).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col("__best")[c].alias(c) for c in df.columns])


def key_lookup(table: DataFrame, keys: dict[str, object], order: Sequence[str] = ()) -> DataFrame:
    """Rows of a keyed table with the given key values, in clustering order.

    A key may be given as one value or as a list of wanted values.  On a
    table bucketed by the partition key, only the buckets that can hold the
    wanted keys are read.
    """
    cond = None
    for name, value in keys.items():
        if isinstance(value, (list, tuple, set)):
            part = F.col(name).isin(list(value))
        else:
            part = F.col(name).isNull() if value is None else F.col(name) == F.lit(value)
        cond = part if cond is None else cond & part
    rows = table if cond is None else table.filter(cond)
    return rows.orderBy(*order) if order else rows
