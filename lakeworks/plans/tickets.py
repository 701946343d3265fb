"""Load of the ticket export, landed as gzip files with fields separated by semicolons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from lakeworks.sinks.files import write_parquet
from lakeworks.sources.delimited import load_delimited

# Columns of the ticket table, in the order of the landed fields.
TICKET_SCHEMA = StructType([
    StructField("id", DoubleType()), StructField("sporting_event_id", DoubleType()),
    StructField("sport_location_id", DoubleType()), StructField("seat_level", DecimalType(1, 0)),
    StructField("seat_section", StringType()), StructField("seat_row", StringType()), StructField("seat", StringType()),
    StructField("ticketholder_id", DoubleType()), StructField("ticket_price", DecimalType(8, 2)),
])


def load_tickets(spark: SparkSession, files: str, table_dir: str, whole_file: bool = False) -> DataFrame:
    """Load every gzip part that ``files`` matches into the ticket table at ``table_dir``, replacing it.

    A gzip file is read by one task.  Set ``whole_file`` when the export came
    as a single file, to spread its rows over all cores before they are written.
    """
    spread = spark.sparkContext.defaultParallelism if whole_file else None
    write_parquet(load_delimited(spark, files, TICKET_SCHEMA, sep=";", quote="", min_partitions=spread), table_dir)
    return spark.read.parquet(table_dir)
