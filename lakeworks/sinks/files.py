"""Table and zone writers.

Paths come from the caller.  Upserts replace only the parts of a table that
they change, and append-only loads add files to an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.keys import latest_per_key
from lakeworks.session import materialize

#: Partition column of tables that are split by a hash of their key.
KEY_PART = "key_part"
#: The one partition of a table that is replaced as a whole only when new rows are complete.
CURRENT = "state=current"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_json_zone(df: DataFrame, path: str, mode: str = "overwrite",
                    partition_by: Sequence[str] = ()) -> None:
    """Write a lake zone as JSON lines; ``overwrite`` replaces the previous contents."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table; ``overwrite`` replaces it, ``append`` adds files."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header and every field quoted; inner quotes doubled; blanks kept as they are."""
    (df.write.mode(mode)
       .option("header", "true").option("quoteAll", "true")
       .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def load_counts(columns: Sequence[str]) -> list[Column]:
    """Aggregates to observe during a write: ``rows``, and ``nulls`` with the number of NULLs by column."""
    nulls = [part for c in columns for part in (F.lit(c), F.count_if(F.col(c).isNull()))]
    return [F.count(F.lit(1)).alias("rows"), F.create_map(*nulls).alias("nulls")]


def current_dir(path: str) -> str:
    """Folder with the rows of a table written by :func:`replace_if_filled`."""
    return f"{path.rstrip('/')}/{CURRENT}"


def replace_if_filled(df: DataFrame, path: str) -> dict:
    """Replace the table at ``path`` by ``df`` and return its :func:`load_counts`, taken while writing.

    Nothing is read a second time to check the load.  Without any row, and
    when the write fails half-way, the table stays as it was: Spark swaps
    the rows in after all tasks are done.  The caller decides what an empty
    load means.  Read the table from :func:`current_dir`.
    """
    seen = Observation()
    name, value = CURRENT.split("=")
    overwrite_partitions(df.observe(seen, *load_counts(df.columns)).withColumn(name, F.lit(value)), path, [name])
    return seen.get


def write_keyed_table(spark: SparkSession, df: DataFrame, table: str, path: str,
                      bucket_cols: Sequence[str], sort_cols: Sequence[str],
                      buckets: int) -> DataFrame:
    """Store a query table bucketed by its partition key and sorted by its clustering columns.

    Rows are first hash-partitioned the way the buckets are, so a bucket is
    one file, or a few: adaptive execution splits a partition that a hot key
    makes large over several tasks.  A later lookup on the bucket key reads
    one bucket, and joins on it need no shuffle.  Rewriting the same input
    replaces the table with the same rows.
    """
    (df.hint("rebalance", buckets, *[F.col(c) for c in bucket_cols])
       .write.mode("overwrite").format("parquet").option("path", path)
       .bucketBy(buckets, *bucket_cols).sortBy(*sort_cols)
       .saveAsTable(table))
    return spark.table(table)


def upsert_by_key(spark: SparkSession, table_dir: str, updates: DataFrame, key: Sequence[str],
                  order: Sequence[str], parts: int = 32) -> DataFrame:
    """Merge ``updates`` into the table at ``table_dir``: per key, the row last in ``order`` wins.

    The table is split into ``parts`` by a hash of the key, and only the parts
    that hold a changed key are rewritten; the files of the others stay as
    they are.  Updates that are not later than the stored row change nothing,
    so merging the same input again writes nothing.  Spark puts each part in
    place after its rows are complete.  ``parts`` belongs to the table: keep it
    the same from run to run.
    """
    columns = updates.columns
    split = updates.withColumn(KEY_PART, F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))
    values = [c for c in columns if c not in key and c not in order]
    if not path_exists(spark, table_dir):
        overwrite_partitions(latest_per_key(split, [*key, KEY_PART], order, values), table_dir, [KEY_PART])
        return spark.read.schema(split.schema).parquet(table_dir).select(*columns)
    stored = spark.read.schema(split.schema).parquet(table_dir)
    known = stored.select(*[F.col(c).alias(f"known_{c}") for c in (*key, KEY_PART)],
                          F.struct(*order).alias("known_order"))
    same_key = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in (*key, KEY_PART)]
    later = materialize(latest_per_key(split, [*key, KEY_PART], order, values).join(
        known, [*same_key, F.col("known_order") >= F.struct(*order)], "left_anti"))
    touched = [row[0] for row in later.select(KEY_PART).distinct().collect()]
    if touched:
        merged = stored.filter(F.col(KEY_PART).isin(touched)).unionByName(later)
        overwrite_partitions(latest_per_key(merged, [*key, KEY_PART], order, values), table_dir, [KEY_PART])
        spark.catalog.refreshByPath(table_dir)
    return spark.read.schema(split.schema).parquet(table_dir).select(*columns)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, key: str,
                    seen: Observation | None = None) -> DataFrame:
    """Append rows whose ``key`` is not yet in the table at ``path``; existing rows stay.

    Rows of ``df`` that share a new key are all appended; NULL counts as a
    key like any other.  ``seen`` receives the :func:`load_counts` of the
    appended rows.  Returns the table after the append.
    """
    if committed(spark, path):
        known = spark.read.parquet(path).select(F.col(key).alias("known_key")).distinct()
        fresh = df.join(known, F.col(key).eqNullSafe(F.col("known_key")), "left_anti")
    else:
        fresh = df
    if seen is not None:
        fresh = fresh.observe(seen, *load_counts(fresh.columns))
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_rows(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> DataFrame:
    """Append literal rows (given as tuples in ``schema`` order) to the table at ``path``."""
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)
