"""Column profiles computed in one typed aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of non-NULL values, mean, sample standard deviation, min and max of numeric columns.

    One row per column; unlike ``DataFrame.describe`` the values stay
    numbers (doubles), and all columns come from a single aggregate.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                     for c in columns])
    return stats.select(F.inline(rows))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How often each whole value occurs (a line count, not a word count); NULL is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
