"""Joins that stay fast when one key holds a large share of the rows.

Three strategies are used:

* a side whose row count is *checked* to be small is broadcast, so the large
  side is never shuffled and hot keys cost nothing;
* otherwise, when a few keys hold much of the large side, only their rows of the
  smaller side are broadcast, and the large side's other rows are shuffled;
* where that cannot be, the rows of hot keys get a deterministic salt (a hash of
  the whole row) and only the matching rows of the smaller side are copied once
  per salt value, so a hot key is spread over ``salt_buckets`` shuffle partitions
  instead of one and every other row is shuffled once.

Adaptive execution may further split skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 256 << 20
DEFAULT_SALT_BUCKETS = 16
FREQUENT_KEYS = 1000
_SALT = "__salt"


def has_at_most(df: DataFrame, rows: int, size: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``rows`` rows, whose values take at most ``size`` bytes.

    Runs as an incremental collect of each row's width with a limit: Spark
    scans one partition, then more only while fewer than ``rows + 1`` rows
    were found, so a large table is rejected after reading a few splits and
    at most ``rows + 1`` numbers reach the Spark driver.  Use it on tables
    read from storage (optionally filtered or projected); a side computed
    from the fact itself is better left to adaptive execution.
    """
    width = F.lit(8 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            width += F.coalesce(F.octet_length(df[name]), F.lit(0))
    widths = df.select(width.alias("width")).limit(rows + 1).collect()
    return len(widths) <= rows and sum(row[0] for row in widths) <= size


def broadcast_allowed(df: DataFrame) -> bool:
    """False when the session turned broadcast joins off (``autoBroadcastJoinThreshold`` = -1)."""
    return df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip() != "-1"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven to be bounded (and broadcasts are on)."""
    return F.broadcast(df) if broadcast_allowed(df) and has_at_most(df, max_rows) else df


def _pairs(on: Sequence[str | tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


def skew_safe_join(big: DataFrame, small: DataFrame, on: Sequence[str | tuple[str, str]],
                   how: str = "inner", *, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS,
                   extra: Column | None = None, size_probe: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` with ``small`` on column pairs ``(big_col, small_col)``.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``; the
    large side is always on the left, so its rows keep their multiplicity.
    Key columns of both sides are kept (unless the join is a semi or anti join),
    so give the two sides distinct column names when both are needed.
    ``extra`` is an optional further predicate over both sides.
    ``size_probe`` is a cheaper DataFrame with at least as many rows and
    values as ``small`` (for example the table that ``small`` deduplicates);
    when given, its size is checked instead, so ``small`` is not computed twice.
    A stream's hot keys are not known beforehand; there the size of a
    micro-batch bounds what one key brings to a task.
    """
    pairs = _pairs(on)
    if broadcast_allowed(small) and has_at_most(small if size_probe is None else size_probe, max_broadcast_rows):
        right = F.broadcast(small)
        cond = [big[b] == right[s] for b, s in pairs]
        if extra is not None:
            cond.append(extra)
        return big.join(right, cond, how)
    # The smaller side is hashed, so the rows of the large one are neither sorted nor spilled.
    small = small.hint("shuffle_hash")
    types = {**dict(big.dtypes), **{f"small.{n}": t for n, t in small.dtypes}}
    comparable = salt_buckets > 1 and not big.isStreaming and all(types[b] == types[f"small.{s}"] for b, s in pairs)
    if comparable and broadcast_allowed(small):
        frequent = frequent_key_hashes(big, [b for b, _ in pairs])
        in_big, in_small = (F.xxhash64(*names).isin(frequent) for names in zip(*pairs, strict=True))
        if frequent and has_at_most(small.filter(in_small), max_broadcast_rows):
            cond = [big[b] == small[s] for b, s in pairs] + ([] if extra is None else [extra])
            often = big.filter(in_big).join(F.broadcast(small.filter(in_small)), cond, how)
            return often.union(big.filter(~in_big).join(small.filter(~in_small), cond, how))
    hot = hot_key_hashes(big, [b for b, _ in pairs], salt_buckets) if comparable else []
    if not hot:
        cond = [big[b] == small[s] for b, s in pairs]
        if extra is not None:
            cond.append(extra)
        return big.join(small, cond, how)
    salted_big = big.withColumn(_SALT, F.when(F.xxhash64(*[b for b, _ in pairs]).isin(hot), F.pmod(
        F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets))).otherwise(0))
    salts = F.when(F.xxhash64(*[s for _, s in pairs]).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn(_SALT, F.explode(salts)).hint("shuffle_hash")
    cond = [salted_big[b] == salted_small[s] for b, s in pairs]
    cond.append(salted_big[_SALT] == salted_small[_SALT])
    if extra is not None:
        cond.append(extra)
    joined = salted_big.join(salted_small, cond, how)
    keep = [salted_big[c] for c in big.columns]
    if how not in ("left_semi", "left_anti"):
        keep += [salted_small[c] for c in small.columns]
    return joined.select(*keep)


def hot_key_hashes(df: DataFrame, columns: Sequence[str], parts: int) -> list[int]:
    """Hashes of the keys that hold more than one in ``parts`` rows of ``df``: fewer than ``parts``, found in one pass."""
    hashed = df.select(F.xxhash64(*columns).alias("key"))
    rows, top = hashed.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(key, {parts})")).first()
    return [item["item"] for item in top or [] if item["count"] * parts > rows]


def frequent_key_hashes(df: DataFrame, columns: Sequence[str], keys: int = FREQUENT_KEYS) -> list[int]:
    """Hashes of the most frequent keys of ``df``, found in one pass; none when they hold less than a quarter of the rows."""
    hashed = df.select(F.xxhash64(*columns).alias("key"))
    rows, top = hashed.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(key, {keys})")).first()
    return [item["item"] for item in top or []] if sum(item["count"] for item in top or []) * 4 >= rows > 0 else []


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str | tuple[str, str]],
                   how: str = "inner", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact to a dimension; the dimension is broadcast only when proven small.

    Otherwise Spark plans a shuffle join and adaptive execution may still turn
    it into a broadcast join from the measured size.
    """
    right = broadcast_if_small(dim, max_broadcast_rows)
    cond = [fact[b] == right[s] for b, s in _pairs(on)]
    return fact.join(right, cond, how)
