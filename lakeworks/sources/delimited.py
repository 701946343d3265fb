"""Loading delimited text (optionally gzip-compressed) into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lakeworks.functions import try_cast
from pyspark.sql.types import StringType, StructField, StructType


def load_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = False, min_partitions: int | None = None, quote: str = '"') -> DataFrame:
    """Read every delimited part under a folder or prefix (or one file) by position.

    Columns are read as text and converted with ``try_cast`` so a bad value
    becomes NULL instead of failing the load.  Gzip parts are decompressed
    by extension.  An empty ``quote`` takes quotes as ordinary characters, for
    exports that never quote a field.  A gzip file cannot be split, so one large file is read by
    one task; ``min_partitions`` spreads the rows out again afterwards.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
           .option("sep", sep).option("header", str(header).lower())
           .option("quote", quote).option("escape", '"').option("mode", "PERMISSIVE")
           .csv(path))
    typed = raw.select(*[try_cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    if min_partitions is not None:
        typed = typed.repartition(min_partitions)
    return typed


def read_csv_dir(spark: SparkSession, path: str, schema: StructType, header: bool = True,
                 recursive: bool = True) -> DataFrame:
    """Read every CSV file under a folder (and its sub-folders), skipping each file's header.

    Fields are double-quoted with doubled quotes inside; blanks are kept as
    they are; empty fields are NULL.  The source file of each row is kept in
    ``source_file`` so rows can be traced and ordered by file.
    """
    df = (spark.read.schema(schema)
          .option("header", str(header).lower()).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("recursiveFileLookup", str(recursive).lower()).option("mode", "PERMISSIVE")
          .csv(path))
    return df.withColumn("source_file", F.col("_metadata.file_path"))
