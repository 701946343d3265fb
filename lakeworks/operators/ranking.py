"""Top-k reports and winners of a maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column in front.

    ``order`` must break every tie so the report is repeatable.  Spark plans
    the sort and limit as one ``TakeOrderedAndProject`` (a bounded heap per
    task), so only ``k`` rows per task ever move; the rank is then numbered
    over those ``k`` rows alone.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def rows_with_max(df: DataFrame, measure: str) -> DataFrame:
    """All rows whose ``measure`` equals the column's maximum (ties give several rows).

    The maximum is one row, so joining it back is a broadcast of a proven
    single row rather than a global sort.
    """
    top = df.agg(F.max(measure).alias("__max"))
    return df.join(F.broadcast(top), F.col(measure) == F.col("__max"), "inner").drop("__max")


def sort_as_number(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Order rows by a text column read as a number; text that is not a number sorts last."""
    key = F.col(column).try_cast("decimal(38,9)")
    return df.orderBy(key.desc_nulls_last() if descending else key.asc_nulls_last(), F.col(column))
