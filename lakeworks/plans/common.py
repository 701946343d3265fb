"""Small helpers shared by the job modules."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import dataset_tag, read_table


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for keyed tables: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def table_name(tables_dir: str, name: str) -> str:
    """Catalog name of a written table, unique per input folder."""
    return re.sub(r"[^0-9A-Za-z_]", "_", f"{name}__{dataset_tag(tables_dir)}").lower()


def input_version(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """Short name for the state of the tables' files: their paths, sizes and modification times.

    Stored copies carry it, so a changed input is never answered from an old
    copy.  The files are listed, not read.
    """
    folders = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    state = files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()[0]
    return format(state & (1 << 64) - 1, "016x")


def count_rows(name_col: str, tables: dict[str, DataFrame], count_col: str = "row_count") -> DataFrame:
    """One ``(name, count)`` row per table, each counted by its own aggregate."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
               .select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
