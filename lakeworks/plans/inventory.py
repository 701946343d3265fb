"""Row counts of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans.common import count_rows
from lakeworks.session import read_table

# Raw inputs of the music service, the sensor lake and the trip load.
RAW_TABLES = ["song_log", "song_catalog", "landing_lines", "customer_landing", "accelerometer_landing",
              "step_trainer_landing", "bike_trips"]


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw input table, repeated rows included."""
    return count_rows("table_name", {t: read_table(spark, tables_dir, t) for t in RAW_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)
