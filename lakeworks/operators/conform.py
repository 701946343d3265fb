"""Conforming loaded rows to a target table's schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from lakeworks.functions import try_cast, whole_number
from lakeworks.sinks.files import write_parquet


def conform_to_schema(df: DataFrame, target: StructType,
                      max_lengths: Mapping[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Order, cast and length-check columns to fit ``target``; return ``(rows, rejects)``.

    Columns are matched by name and cast with ``try_cast`` (integers also
    accept whole numbers written with a fraction or exponent).  A value that
    does not convert, or text longer than its ``max_lengths`` limit, becomes
    NULL in ``rows`` and is listed in ``rejects`` as ``(column_name, value,
    reason)``.  Missing target columns are NULL.
    """
    limits = dict(max_lengths or {})
    cols, faults = [], []
    for field in target.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(field.name)
        if isinstance(field.dataType, IntegralType) and dict(df.dtypes)[field.name] == "string":
            value = whole_number(raw, field.dataType.simpleString())
        else:
            value = try_cast(raw, field.dataType.simpleString())
        too_long = None
        if field.name in limits:
            too_long = F.length(raw.cast("string")) > limits[field.name]
            value = F.when(~too_long, value)
        cols.append(value.alias(field.name))
        failed = raw.isNotNull() & value.isNull()
        reason = F.lit(f"does not fit {field.dataType.simpleString()}")
        if too_long is not None:
            reason = F.when(too_long, F.lit(f"longer than {limits[field.name]}")).otherwise(reason)
        faults.append(F.when(failed, F.struct(F.lit(field.name).alias("column_name"),
                                              raw.cast("string").alias("value"), reason.alias("reason"))))
    rows = df.select(*cols)
    rejects = (df.select(F.filter(F.array(*faults), lambda x: x.isNotNull()).alias("faults"))
               .select(F.inline("faults"))) if faults else df.sparkSession.createDataFrame(
        [], "column_name string, value string, reason string")
    return rows, rejects


class TableRules(NamedTuple):
    """What a table demands of its rows: columns that are never NULL, text limits in UTF-8 bytes, a primary key."""

    required: tuple[str, ...] = ()
    limits: Mapping[str, int] = {}
    text_limit: int = 256
    key: str | None = None


def load_under_rules(df: DataFrame, rules: TableRules, path: str) -> DataFrame:
    """Write the rows of ``df`` under ``path``, each in the folder of its ``outcome``; return them with ``reason``.

    ``outcome`` is ``loaded``, ``unfit`` (a rule is broken, named in
    ``reason``) or ``repeated`` (another fit row with the same key is loaded).
    The folder ``outcome=loaded`` is the table.  The rows are stored once with
    a number before keys are compared: only keys and numbers are shuffled to
    find the repeated rows, and the whole rows are then marked by number.
    """
    spark = df.sparkSession
    faults = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in rules.required]
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            most = rules.limits.get(field.name, rules.text_limit)
            faults.append(F.when(F.octet_length(field.name) > most, F.lit(f"{field.name} is longer than {most} bytes")))
    judged = df.withColumn("reason", F.nullif(F.concat_ws("; ", *faults), F.lit("")))
    outcome = F.when(F.col("reason").isNotNull(), "unfit")
    if rules.key is None:
        judged = judged.withColumn("outcome", outcome.otherwise("loaded"))
    else:
        write_parquet(judged.withColumn("row_number", F.monotonically_increasing_id()), f"{path}_judged")
        judged = spark.read.parquet(f"{path}_judged")
        fit = judged.filter("reason is null").select(F.col(rules.key).alias("key"), "row_number")
        shared = fit.groupBy("key").agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = shared.select(F.col("key").alias("shared_key"), "first")
        again = fit.join(shared, F.col("key").eqNullSafe(F.col("shared_key"))).filter("row_number <> first").select(F.col("row_number").alias("again"))
        judged = judged.join(again, F.col("row_number") == F.col("again"), "left").withColumn(
            "outcome", outcome.when(F.col("again").isNotNull(), "repeated").otherwise("loaded")) \
            .withColumn("reason", F.when(F.col("outcome") == "repeated", f"{rules.key} is loaded already").otherwise(F.col("reason")))
    written = judged.select(*df.columns, "reason", "outcome")
    write_parquet(written, path, partition_by=["outcome"])
    return spark.read.schema(written.schema).parquet(path)
