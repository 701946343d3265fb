"""Running counts per key over time that do not put a whole key into one task.

A window partitioned only by user would send every row of the busiest user
to a single task.  These operators split each key's timeline into fixed time
buckets: the count inside a bucket comes from a window partitioned by
``(key, bucket)``, and the contribution of the other buckets comes from a
second, tiny window over per-bucket totals (at most one row per key and
bucket).  The sum equals the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000


def _bucketed(df: DataFrame, ts: str, flag: Column, bucket_ms: int) -> DataFrame:
    return (df.withColumn("__b", F.floor(F.col(ts) / F.lit(bucket_ms)))
              .withColumn("__f", flag.cast("bigint")))


def _bucket_totals(rows: DataFrame, key: Sequence[str], descending: bool) -> DataFrame:
    totals = rows.groupBy(*key, "__b").agg(F.sum("__f").alias("__n"))
    order = F.col("__b").desc() if descending else F.col("__b").asc()
    others = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*key, "__b", F.coalesce(F.sum("__n").over(others), F.lit(0)).alias("__other"))


def count_at_or_after(df: DataFrame, key: Sequence[str], ts: str, flag: Column, out: str,
                      bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out``: how many rows of the same key with ``flag`` set have ``ts`` >= this row's.

    Rows of one key with equal ``ts`` get equal counts.
    """
    rows = _bucketed(df, ts, flag, bucket_ms)
    inside = (Window.partitionBy(*key, "__b").orderBy(F.col(ts).desc())
              .rangeBetween(Window.unboundedPreceding, 0))
    with_inside = rows.withColumn("__in", F.sum("__f").over(inside))
    later = _bucket_totals(rows, key, descending=True)
    joined = with_inside.join(later, [*key, "__b"], "inner")
    return joined.select(*df.columns, (F.col("__in") + F.col("__other")).cast("bigint").alias(out))


def count_up_to(df: DataFrame, key: Sequence[str], ts: str, tiebreak: Sequence[str], flag: Column,
                out: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out``: flagged rows of the same key up to and including this row.

    Rows are ordered by ``ts`` and then ``tiebreak``; rows equal in all of
    these are counted one after another.
    """
    rows = _bucketed(df, ts, flag, bucket_ms)
    order = [F.col(ts).asc()] + [F.col(c).asc() for c in tiebreak]
    inside = (Window.partitionBy(*key, "__b").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_inside = rows.withColumn("__in", F.sum("__f").over(inside))
    earlier = _bucket_totals(rows, key, descending=False)
    joined = with_inside.join(earlier, [*key, "__b"], "inner")
    return joined.select(*df.columns, (F.col("__in") + F.col("__other")).cast("bigint").alias(out))


def previous_value(df: DataFrame, key: Sequence[str], ts: str, tiebreak: Sequence[str], value: str, out: str,
                   bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key (by ``ts``, then ``tiebreak``).

    Inside a time bucket the previous row comes from a window over
    ``(key, bucket)``; the first row of a bucket takes the last value of the
    key's previous non-empty bucket, found from one summary row per bucket.
    The first row of a key gets NULL.
    """
    rows = df.withColumn("__b", F.floor(F.col(ts) / F.lit(bucket_ms)))
    order = [F.col(ts).asc()] + [F.col(c).asc() for c in tiebreak]
    inside = Window.partitionBy(*key, "__b").orderBy(*order)
    with_inside = (rows.withColumn("__prev", F.lag(value).over(inside))
                   .withColumn("__first", F.row_number().over(inside) == 1))
    last = F.max(F.struct(*[F.col(c) for c in [ts, *tiebreak, value]]))[value]
    buckets = rows.groupBy(*key, "__b").agg(last.alias("__last"))
    by_bucket = Window.partitionBy(*key).orderBy("__b")
    carried = buckets.select(*key, "__b", F.lag("__last").over(by_bucket).alias("__carry"))
    joined = with_inside.join(carried, [*key, "__b"], "inner")
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.select(*df.columns, prev.alias(out))
