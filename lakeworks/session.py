"""Session helpers: building a session, locating shared storage, reading tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lakeworks", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables, zones and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder, which is also registered
    as its checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base is None:
        current = sc.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="lakeworks-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small derived tables that later steps use more than once: they are
    read back from the checkpoint instead of being recomputed from the large
    inputs, and a lost executor does not send the recomputation back to the
    start.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return df.checkpoint(eager=True)


def dataset_tag(tables_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    clean = tables_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(clean) or 'root'}-{digest}"


def output_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for one written table or zone of the jobs run over ``tables_dir``."""
    return "/".join([shared_dir(spark), "lakeworks", dataset_tag(tables_dir), *parts])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Register input tables as temporary views, so they can be queried with ``spark.sql``."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
