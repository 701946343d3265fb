"""Data-quality checks that return a report instead of stopping at the first failure.

A report has one row per check: ``check``, ``observed``, ``expected`` (when the
check compares with a value) and ``passed``.  ``raise_on_failure`` turns a
report into an error naming every failed check; it collects only the report,
whose size is the number of checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


class DataQualityError(ValueError):
    """Raised when one or more checks of a report fail."""


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, nulls)`` for each column, from one aggregate pass."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls"))
                      for c in cols])
    return counts.select(F.inline(pairs))


def has_rows_check(df: DataFrame, name: str) -> DataFrame:
    """``name`` observes the row count and passes when it is above zero."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(name).alias("check"), F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") > 0).alias("passed"))


def not_null_check(df: DataFrame, column: str, name: str) -> DataFrame:
    """``name`` observes the NULL count of ``column`` and passes when it is zero."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("observed")).select(
        F.lit(name).alias("check"), F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") == 0).alias("passed"))


def table_checks(df: DataFrame, table: str, not_null: Sequence[str] = ()) -> DataFrame:
    """Row-count and NULL checks of one table, computed in a single pass."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    stats = df.agg(*aggs)
    checks = [F.struct(F.lit(f"{table}_has_rows").alias("check"),
                       F.col("rows").cast("bigint").alias("observed"),
                       (F.col("rows") > 0).alias("passed"))]
    checks += [F.struct(F.lit(f"{table}_null_{c}").alias("check"),
                        F.col(f"null_{c}").cast("bigint").alias("observed"),
                        (F.col(f"null_{c}") == 0).alias("passed")) for c in not_null]
    return stats.select(F.inline(F.array(*checks)))


def expected_value_check(spark: SparkSession, name: str, observed: Column | DataFrame,
                         expected: int) -> DataFrame:
    """``name`` compares a one-row, one-column DataFrame with ``expected``."""
    value = observed.columns[0]
    return observed.select(F.lit(name).alias("check"), F.col(value).cast("bigint").alias("observed"),
                           F.lit(expected).cast("bigint").alias("expected"),
                           F.col(value).cast("bigint").eqNullSafe(F.lit(expected)).alias("passed"))


def raise_on_failure(report: DataFrame) -> None:
    """Raise :class:`DataQualityError` naming every failed check of ``report``."""
    failed = [r["check"] for r in report.filter(~F.coalesce(F.col("passed"), F.lit(False)))
              .select("check").collect()]
    if failed:
        raise DataQualityError("data quality checks failed: " + ", ".join(sorted(failed)))


def schema_check(df: DataFrame, expected: StructType) -> DataFrame:
    """Compare a table's columns and types with the expected list.

    One row per expected or actual column: ``column_name``, ``expected``
    type, ``actual`` type (NULL when missing) and ``passed``.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    rows = [(name, wanted.get(name), actual.get(name), wanted.get(name) == actual.get(name))
            for name in list(wanted) + [n for n in actual if n not in wanted]]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected string, actual string, passed boolean")


def foreign_key_check(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    """``name`` observes the non-NULL fact keys with no dimension row and passes when there are none."""
    keys = dim.select(F.col(dim_key).alias("__k")).distinct()
    orphans = fact.filter(F.col(fact_key).isNotNull()).join(keys, F.col(fact_key) == F.col("__k"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(name).alias("check"), F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") == 0).alias("passed"))


def _sql_check(spark: SparkSession, position: int, query: str, expected: bool | int | float | str | None) -> DataFrame:
    """One report row: the first column of the query's first row against ``expected``."""
    found = spark.sql(query).limit(1)
    value, number = F.col("v"), isinstance(found.schema[0].dataType, NumericType)
    text = F.lit(expected).cast("string")
    same = value == F.lit(expected) if number and isinstance(expected, (int, float)) and not isinstance(expected, bool) \
        else value.cast("string") == text
    passed = value.isNull() if expected is None else F.coalesce(same, F.lit(False))
    return found.toDF("v", *[f"v{i}" for i in range(1, len(found.columns))]).agg(F.first("v").alias("v")).select(
        F.lit(position).alias("position"), F.lit(query).alias("check_sql"), text.alias("expected"),
        value.cast("string").alias("observed"), passed.alias("passed"))


def run_sql_checks(spark: SparkSession, checks: Sequence[tuple[str, bool | int | float | str | None]]) -> list[tuple]:
    """Run every ``(query, expected)`` and return ``(position, check_sql, expected, observed, passed)`` rows.

    A check passes when the first column of the query's first row equals
    ``expected``; NULL or no row passes only if None is expected.  All checks
    run as one job, so they share what they read.  A query that cannot run
    fails its own check: one with an error in it is left out, and if the job
    itself fails, each check runs alone.
    """
    rows, ready = {}, {}
    for position, (query, expected) in enumerate(checks, start=1):
        shown = None if expected is None else str(expected).lower() if isinstance(expected, bool) else str(expected)
        rows[position] = (position, query, shown, None, False)
        try:
            ready[position] = _sql_check(spark, position, query, expected)
        except PySparkException:
            continue

    def run(parts: list[DataFrame]) -> None:
        report = parts[0]
        for part in parts[1:]:
            report = report.unionByName(part)
        rows.update({row["position"]: tuple(row) for row in report.collect()})

    try:
        if ready:
            run(list(ready.values()))
    except PySparkException:
        for part in ready.values():
            try:
                run([part])
            except PySparkException:
                continue
    return [rows[position] for position in sorted(rows)]
