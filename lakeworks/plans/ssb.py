"""Star-schema benchmark (SSB) style queries on two physical layouts.

SSB view of the shared tables: a *line order* is a line item with its order
(order date as ``yyyymmdd``, discount as a whole percentage, revenue =
price × (1 − discount)); category is the part type, brand the part brand; a
customer's or supplier's city is its nation and its region the nation's
region.

* **plain** layout: the view is joined from the shared tables at query time;
* **tuned** layout (:func:`ssb_star_build`): ``lineorder`` stored pre-joined,
  bucketed by part key and sorted by order date; ``part`` bucketed the same
  way, so joins on part key need no shuffle; the small dimensions are
  broadcast to every fact task.

The four queries give equal results on both layouts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import date_key
from lakeworks.operators.joins import join_dimension
from lakeworks.plans.common import count_rows, default_buckets, input_version, table_name
from lakeworks.session import output_dir, read_table
from lakeworks.sinks.files import write_keyed_table, write_parquet

SHARED_TABLES = ("lineitem", "orders", "part", "supplier", "customer", "nation", "region")


@dataclass
class SsbTables:
    """The five SSB tables of one layout."""

    lineorder: DataFrame
    part: DataFrame
    supplier: DataFrame
    customer: DataFrame
    dwdate: DataFrame


def lineorders(lineitem: DataFrame, orders: DataFrame, first_day: dt.date | None = None,
               last_day: dt.date | None = None) -> DataFrame:
    """Line items with their order, in SSB columns.

    Optional order-date bounds are applied to the raw order column, so they
    reach the Parquet scan of ``orders`` as pushed filters.
    """
    heads = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    if first_day is not None:
        heads = heads.filter(F.col("o_orderdate") >= F.lit(dt.datetime.combine(first_day, dt.time())))
    if last_day is not None:
        heads = heads.filter(F.col("o_orderdate") < F.lit(dt.datetime.combine(last_day + dt.timedelta(days=1),
                                                                             dt.time())))
    lines = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity",
                            "l_extendedprice", "l_discount")
    joined = lines.join(heads, lines["l_orderkey"] == heads["o_orderkey"], "inner")
    return joined.select(
        F.col("l_orderkey").alias("lo_orderkey"), F.col("l_linenumber").alias("lo_linenumber"),
        F.col("o_custkey").alias("lo_custkey"), F.col("l_partkey").alias("lo_partkey"),
        F.col("l_suppkey").alias("lo_suppkey"), date_key("o_orderdate").alias("lo_orderdate"),
        F.col("l_quantity").alias("lo_quantity"), F.col("l_extendedprice").alias("lo_extendedprice"),
        F.round(F.col("l_discount") * 100).cast("int").alias("lo_discount"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("lo_revenue"))


def _geography(nation: DataFrame, region: DataFrame) -> DataFrame:
    return join_dimension(nation.select("n_nationkey", "n_name", "n_regionkey"),
                          region.select("r_regionkey", "r_name"), [("n_regionkey", "r_regionkey")], "left")


def ssb_part(part: DataFrame) -> DataFrame:
    return part.select(F.col("p_partkey"), F.col("p_type").alias("p_category"), F.col("p_brand").alias("p_brand1"))


def ssb_supplier(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    geo = _geography(nation, region)
    return join_dimension(supplier.select("s_suppkey", "s_nationkey"), geo, [("s_nationkey", "n_nationkey")], "left") \
        .select("s_suppkey", F.col("n_name").alias("s_city"), F.col("r_name").alias("s_region"))


def ssb_customer(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    geo = _geography(nation, region)
    return join_dimension(customer.select("c_custkey", "c_nationkey"), geo, [("c_nationkey", "n_nationkey")], "left") \
        .select("c_custkey", F.col("n_name").alias("c_city"), F.col("r_name").alias("c_region"))


def ssb_dates(orders: DataFrame) -> DataFrame:
    days = orders.select(F.to_date("o_orderdate").alias("d")).dropna().distinct()
    return days.select(date_key("d").alias("d_datekey"), F.year("d").cast("int").alias("d_year"),
                       F.date_format("d", "MMMyyyy").alias("d_yearmonth"), F.col("d").alias("d_date"))


def plain_tables(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> SsbTables:
    """SSB tables as views over the shared tables (plain layout)."""
    t = {n: read_table(spark, tables_dir, n)
         for n in SHARED_TABLES}
    return SsbTables(lineorders(t["lineitem"], t["orders"], first_day, last_day), ssb_part(t["part"]),
                     ssb_supplier(t["supplier"], t["nation"], t["region"]),
                     ssb_customer(t["customer"], t["nation"], t["region"]), ssb_dates(t["orders"]))


def ssb_star_build(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the SSB tables in the tuned layout and report their row counts."""
    n = buckets or default_buckets(spark)
    version = input_version(spark, tables_dir, SHARED_TABLES)
    plain = plain_tables(spark, tables_dir)
    lineorder = write_keyed_table(spark, plain.lineorder, table_name(tables_dir, f"ssb_lineorder_{version}"),
                                  output_dir(spark, tables_dir, "ssb", version, "lineorder"),
                                  ["lo_partkey"], ["lo_orderdate"], n)
    part = write_keyed_table(spark, plain.part, table_name(tables_dir, f"ssb_part_{version}"),
                             output_dir(spark, tables_dir, "ssb", version, "part"), ["p_partkey"], ["p_partkey"], n)
    small = {}
    for name, df in (("supplier", plain.supplier), ("customer", plain.customer), ("dwdate", plain.dwdate)):
        path = output_dir(spark, tables_dir, "ssb", version, name)
        write_parquet(df, path)
        small[name] = spark.read.parquet(path)
    return count_rows("table_name", {"lineorder": lineorder, "part": part, **small})


def tuned_tables(spark: SparkSession, tables_dir: str) -> SsbTables:
    """The stored tuned layout of the inputs as they are now, built first when it does not exist yet."""
    version = input_version(spark, tables_dir, SHARED_TABLES)
    names = {n: table_name(tables_dir, f"ssb_{n}_{version}") for n in ("lineorder", "part")}
    if not all(spark.catalog.tableExists(v) for v in names.values()):
        ssb_star_build(spark, tables_dir)
    small = {n: spark.read.parquet(output_dir(spark, tables_dir, "ssb", version, n)) for n in ("supplier", "customer", "dwdate")}
    return SsbTables(spark.table(names["lineorder"]), spark.table(names["part"]), small["supplier"],
                     small["customer"], small["dwdate"])


def _tables(spark: SparkSession, tables_dir: str, layout: str, first_day=None, last_day=None) -> SsbTables:
    if layout == "plain":
        return plain_tables(spark, tables_dir, first_day, last_day)
    if layout == "tuned":
        return tuned_tables(spark, tables_dir)
    raise ValueError(f"unknown layout {layout!r}")


# --------------------------------------------------------------------------- queries

def one_dim(t: SsbTables, year: int = 1997, discount: tuple[int, int] = (1, 3), max_quantity: int = 24) -> DataFrame:
    """Sum of price × discount for one year, a discount band and small quantities."""
    lo = t.lineorder.filter((F.col("lo_orderdate") >= year * 10000 + 101) & (F.col("lo_orderdate") <= year * 10000 + 1231)
                            & F.col("lo_discount").between(*discount) & (F.col("lo_quantity") < max_quantity))
    return lo.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).alias("revenue"))


def ssb_one_dim(spark: SparkSession, tables_dir: str, layout: str = "plain") -> DataFrame:
    """SSB Q1.1 style: revenue of 1997 lines with discount 1-3 and quantity under 24."""
    return one_dim(_tables(spark, tables_dir, layout, dt.date(1997, 1, 1), dt.date(1997, 12, 31)))


_LO = """(SELECT l.l_partkey AS partkey, l.l_suppkey AS suppkey, o.o_custkey AS custkey,
        CAST(o.o_orderdate AS DATE) AS orderdate, l.l_quantity AS quantity, l.l_extendedprice AS price,
        CAST(round(l.l_discount * 100) AS INTEGER) AS discount, l.l_extendedprice * (1 - l.l_discount) AS revenue
     FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey)"""
SSB_ONE_DIM_SQL = f"""
SELECT sum(price * discount) AS revenue FROM {_LO} lo
WHERE year(orderdate) = 1997 AND discount BETWEEN 1 AND 3 AND quantity < 24
"""


def two_dim(t: SsbTables, category: str = "PROMO", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region."""
    parts = t.part.filter(F.col("p_category") == category)
    supps = t.supplier.filter(F.col("s_region") == region)
    lo = join_dimension(t.lineorder, parts, [("lo_partkey", "p_partkey")])
    lo = join_dimension(lo, supps, [("lo_suppkey", "s_suppkey")])
    return (lo.groupBy(F.floor(F.col("lo_orderdate") / 10000).cast("int").alias("year"),
                       F.col("p_brand1").alias("brand"))
            .agg(F.sum("lo_revenue").alias("revenue")))


def ssb_two_dim(spark: SparkSession, tables_dir: str, layout: str = "plain") -> DataFrame:
    """SSB Q2.1 style: revenue by year and brand for category PROMO and supplier region AMERICA."""
    return two_dim(_tables(spark, tables_dir, layout))


SSB_TWO_DIM_SQL = f"""
SELECT CAST(year(lo.orderdate) AS INTEGER) AS year, p.p_brand AS brand, sum(lo.revenue) AS revenue
FROM {_LO} lo JOIN part p ON lo.partkey = p.p_partkey JOIN supplier s ON lo.suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'PROMO' AND r.r_name = 'AMERICA' GROUP BY 1, 2
"""


def drill(t: SsbTables, cities: tuple[str, ...] = ("NATION_15", "NATION_20"),
          yearmonth: str = "Dec1997") -> DataFrame:
    """Revenue by customer city, supplier city and year for chosen cities in one month."""
    month = dt.datetime.strptime(yearmonth, "%b%Y")
    first_key = month.year * 10000 + month.month * 100
    # Date keys are yyyymmdd, so the month is a range of keys and no date table is read.
    lo = t.lineorder.filter(F.col("lo_orderdate").between(first_key + 1, first_key + 31))
    lo = join_dimension(lo, t.customer.filter(F.col("c_city").isin(*cities)), [("lo_custkey", "c_custkey")])
    lo = join_dimension(lo, t.supplier.filter(F.col("s_city").isin(*cities)), [("lo_suppkey", "s_suppkey")])
    return (lo.groupBy("c_city", "s_city", F.lit(month.year).cast("int").alias("year"))
            .agg(F.sum("lo_revenue").alias("revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("revenue").desc_nulls_last(),
                     F.col("c_city").asc_nulls_last(), F.col("s_city").asc_nulls_last()))


def ssb_drill(spark: SparkSession, tables_dir: str, layout: str = "plain",
              cities: tuple[str, ...] = ("NATION_15", "NATION_20"), yearmonth: str = "Dec1997") -> DataFrame:
    """SSB Q3.4 style: revenue by customer city, supplier city and year for two cities in one month."""
    month = dt.datetime.strptime(yearmonth, "%b%Y").date()
    end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return drill(_tables(spark, tables_dir, layout, month, end), cities, yearmonth)


SSB_DRILL_SQL = f"""
SELECT cn.n_name AS c_city, sn.n_name AS s_city, CAST(year(lo.orderdate) AS INTEGER) AS year,
       sum(lo.revenue) AS revenue
FROM {_LO} lo JOIN customer c ON lo.custkey = c.c_custkey JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN supplier s ON lo.suppkey = s.s_suppkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE cn.n_name IN ('NATION_15', 'NATION_20') AND sn.n_name IN ('NATION_15', 'NATION_20')
  AND strftime(lo.orderdate, '%b%Y') = 'Dec1997'
GROUP BY 1, 2, 3 ORDER BY year, revenue DESC, c_city, s_city
"""


def same_dist(t: SsbTables) -> DataFrame:
    """Price × discount per order date for lines whose part exists.

    On the tuned layout both sides are bucketed by part key with the same
    bucket count, so the semi join reads matching buckets without a shuffle.
    """
    lo = t.lineorder.join(t.part.select("p_partkey"), F.col("lo_partkey") == F.col("p_partkey"), "left_semi")
    return (lo.groupBy("lo_orderdate").agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).alias("revenue"))
            .select(F.to_date(F.col("lo_orderdate").cast("string"), "yyyyMMdd").alias("orderdate"), "revenue")
            .orderBy(F.col("orderdate").asc_nulls_last()))


def ssb_same_dist(spark: SparkSession, tables_dir: str, layout: str = "tuned") -> DataFrame:
    """Price × discount per order date on the co-located (bucketed) tables."""
    return same_dist(_tables(spark, tables_dir, layout))


SSB_SAME_DIST_SQL = f"""
SELECT lo.orderdate, sum(lo.price * lo.discount) AS revenue FROM {_LO} lo
WHERE lo.partkey IN (SELECT p_partkey FROM part) GROUP BY 1 ORDER BY 1
"""
