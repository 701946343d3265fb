"""JSON and plain-text files: reading zones and lines, registering schema-on-read tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, recursive: bool = False,
              view: str | None = None) -> DataFrame:
    """Read JSON-lines files (optionally from every sub-folder) and optionally register a view for SQL."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def register_json_table(spark: SparkSession, name: str, path: str, schema: StructType) -> DataFrame:
    """Catalog table over JSON files with a fixed schema read at query time.

    Malformed JSON fails the query (``FAILFAST``) instead of silently
    producing NULL rows, as a table defined over landed files should.  An
    earlier table of that name is redefined; its files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="json", schema=schema, mode="FAILFAST")
    return spark.table(name)


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per text line (``value``) with the file it came from (``source_file``)."""
    df = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_concatenated_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON objects written back to back without line breaks: ``path`` and ``text`` of each.

    The files are cut at ``}{`` while they are read, so many tasks share one
    huge line.  A cut inside a string is mended: the quotes before a piece tell
    whether it starts inside one.  They are counted within each block of a
    file and then summed over the blocks, so no task sees a whole file.  The
    last text of a file is cut off if the file is.
    """
    pieces = spark.read.option("lineSep", "}{").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value",
        (F.regexp_count(F.regexp_replace("value", r"\\.", ""), F.lit('"')) % 2).alias("odd"))
    so_far = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    quotes = pieces.withColumn("after", F.sum("odd").over(so_far) % 2)
    inside = (F.col("after") + F.col("odd")) % 2
    # Pieces that open an object if the block starts outside a string (even) or inside one (odd).
    opened = quotes.withColumn("even", F.count_if(inside == 0).over(so_far)).withColumn("uneven", F.count_if(inside == 1).over(so_far))

    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (opened.groupBy("path", "block").agg((F.sum("odd") % 2).alias("odd"), F.max("even").alias("even"), F.max("uneven").alias("uneven"))
              .withColumn("start", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
              .withColumn("opens", F.when(F.col("start") == 0, F.col("even")).otherwise(F.col("uneven")))
              .select("path", "block", "start", F.coalesce(F.sum("opens").over(earlier), F.lit(0)).alias("objects_before"),
                      F.sum("opens").over(Window.partitionBy("path")).alias("objects")))
    numbered = opened.join(blocks, ["path", "block"]).select(
        "path", "block", "at", "value", "objects", ((inside + F.col("start")) % 2 == 0).alias("opens"),
        ((F.col("after") + F.col("start")) % 2 == 0).alias("closes"),
        (F.col("objects_before") + F.when(F.col("start") == 0, F.col("even")).otherwise(F.col("uneven"))).alias("number"))
    whole = numbered.filter("opens and closes").select("path", "number", "objects", "value")
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    mended = (numbered.filter("not (opens and closes)").groupBy("path", "number", "objects")
              .agg(F.array_join(F.transform(parts, lambda p: p["value"]), "}{").alias("value")))
    opening = F.when(F.col("number") > 1, "{").otherwise("")
    closing = F.when(F.col("number") < F.col("objects"), "}").otherwise("")
    return whole.unionByName(mended).select("path", F.concat(opening, "value", closing).alias("text"))
