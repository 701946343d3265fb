"""Normalising and denormalising the order tables.

These jobs move between normal forms: an array of purchased items becomes
one row per item (first normal form), a repeated text attribute moves to a
lookup table (third normal form), and a wide join-free table is built for
reporting, with the caveat that per-order amounts repeat on every line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.joins import join_dimension
from lakeworks.operators.keys import dense_surrogate_key
from lakeworks.session import output_dir, read_table
from lakeworks.sinks.files import write_parquet


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --------------------------------------------------------------------------- first normal form

def split_items(orders_with_items: DataFrame, key: Sequence[str], items: str,
                number_col: str = "item_number", item_col: str = "item_name") -> tuple[DataFrame, DataFrame]:
    """Split rows holding an item array into a header table and one detail row per element.

    Returns ``(header, detail)``: the header keeps the non-array columns once
    per row; the detail numbers elements from 1 within each row.  Joining the
    detail back to the header restores every element.
    """
    header = orders_with_items.drop(items)
    detail = orders_with_items.select(*key, F.posexplode(items).alias("__pos", item_col)).select(
        *key, (F.col("__pos") + 1).cast("int").alias(number_col), item_col)
    return header, detail


def split_order_items_from(orders_with_items: DataFrame, header_path: str) -> DataFrame:
    """Normalise ``(o_orderkey, o_custkey, items)`` rows; write the header, return the items."""
    header, detail = split_items(orders_with_items, ["o_orderkey"], "items")
    write_parquet(header.select(F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key")),
                  header_path)
    return detail.select(F.col("o_orderkey").alias("order_key"), "item_number", "item_name")


# --------------------------------------------------------------------------- third normal form

def extract_lookup(df: DataFrame, column: str, id_col: str, lookup_path: str,
                   value_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Move a text column to its own lookup table and leave an integer id in its place.

    The lookup (one row per distinct non-NULL value, with a unique id) is
    written first and read back, so the ids joined onto the rows are exactly
    the stored ones.  Returns ``(lookup, rows_with_id)``.
    """
    value_col = value_col or column
    values = df.select(F.col(column).alias(value_col)).filter(F.col(value_col).isNotNull()).distinct()
    write_parquet(dense_surrogate_key(values, id_col, start=1), lookup_path)
    lookup = df.sparkSession.read.parquet(lookup_path)
    rows = join_dimension(df, lookup, [(column, value_col)], "left").drop(value_col, column)
    return lookup, rows


def extract_priority_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the order priority text to a lookup table; write orders with ``priority_id`` instead."""
    (orders,) = _t(spark, tables_dir, "orders")
    lookup, rows = extract_lookup(orders, "o_orderpriority", "priority_id",
                                  output_dir(spark, tables_dir, "orders", "priority_lookup"), "priority")
    write_parquet(rows, output_dir(spark, tables_dir, "orders", "orders_3nf"))
    return lookup.select(F.col("priority_id").cast("bigint"), "priority")



# --------------------------------------------------------------------------- denormalised tables

def order_lines_wide(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, part: DataFrame) -> DataFrame:
    """One row per line item with its order, customer and part; the order total repeats per line."""
    lines = lineitem.select("l_orderkey", "l_partkey", "l_extendedprice")
    heads = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    joined = lines.join(heads, lines["l_orderkey"] == heads["o_orderkey"], "inner")
    joined = join_dimension(joined, customer.select("c_custkey", "c_name"), [("o_custkey", "c_custkey")])
    joined = join_dimension(joined, part.select("p_partkey", "p_name"), [("l_partkey", "p_partkey")])
    return joined.select(F.col("o_orderkey").alias("order_key"), F.col("c_name").alias("customer_name"),
                         F.year("o_orderdate").cast("int").alias("order_year"), F.col("p_name").alias("part_name"),
                         F.col("l_extendedprice").alias("line_amount"), F.col("o_totalprice").alias("order_total"))


def denormalize_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide order-line table (replacing earlier contents) and return it."""
    wide = order_lines_wide(*_t(spark, tables_dir, "lineitem", "orders", "customer", "part"))
    path = output_dir(spark, tables_dir, "orders", "order_lines_wide")
    write_parquet(wide, path)
    return spark.read.parquet(path)


DENORMALIZE_ORDER_LINES_SQL = """
SELECT o.o_orderkey AS order_key, c.c_name AS customer_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
       p.p_name AS part_name, l.l_extendedprice AS line_amount, o.o_totalprice AS order_total
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey
"""


def order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join-free table of each order's amount with its customer name."""
    orders, customer = _t(spark, tables_dir, "orders", "customer")
    joined = join_dimension(orders.select("o_orderkey", "o_custkey", "o_totalprice"),
                            customer.select("c_custkey", "c_name"), [("o_custkey", "c_custkey")])
    return joined.select(F.col("o_orderkey").alias("order_key"), F.col("c_name").alias("customer_name"),
                         F.col("o_totalprice").alias("amount"))


ORDER_AMOUNTS_SQL = """
SELECT o.o_orderkey AS order_key, c.c_name AS customer_name, o.o_totalprice AS amount
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
"""


def order_totals_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and number of orders per priority, each order counted once."""
    (orders,) = _t(spark, tables_dir, "orders")
    return orders.groupBy(F.col("o_orderpriority").alias("priority")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("total"))


ORDER_TOTALS_BY_PRIORITY_SQL = """
SELECT o_orderpriority AS priority, count(*) AS orders, sum(o_totalprice) AS total FROM orders GROUP BY 1
"""


def big_spenders(spark: SparkSession, tables_dir: str, threshold: float = 100000.0) -> DataFrame:
    """Single purchases above ``threshold`` with customer, store, store state, item and segment."""
    lineitem, orders, customer, supplier, nation, part = _t(
        spark, tables_dir, "lineitem", "orders", "customer", "supplier", "nation", "part")
    lines = lineitem.filter(F.col("l_extendedprice") > threshold).select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice")
    heads = orders.select("o_orderkey", "o_custkey")
    joined = lines.join(heads, lines["l_orderkey"] == heads["o_orderkey"], "inner")
    joined = join_dimension(joined, customer.select("c_custkey", "c_name", "c_mktsegment"),
                            [("o_custkey", "c_custkey")])
    stores = join_dimension(supplier.select("s_suppkey", "s_name", "s_nationkey"),
                            nation.select("n_nationkey", "n_name"), [("s_nationkey", "n_nationkey")])
    joined = join_dimension(joined, stores, [("l_suppkey", "s_suppkey")])
    joined = join_dimension(joined, part.select("p_partkey", "p_name"), [("l_partkey", "p_partkey")])
    return joined.select(F.col("c_name").alias("customer_name"), F.col("s_name").alias("store"),
                         F.col("n_name").alias("state"), F.col("p_name").alias("item"),
                         F.col("c_mktsegment").alias("segment"), F.col("l_extendedprice").alias("amount"))


BIG_SPENDERS_SQL = """
SELECT c.c_name AS customer_name, s.s_name AS store, n.n_name AS state, p.p_name AS item,
       c.c_mktsegment AS segment, l.l_extendedprice AS amount
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN part p ON l.l_partkey = p.p_partkey
WHERE l.l_extendedprice > 100000
"""
