"""The rental star schema and its OLAP reports, over the order/line-item tables.

Rental view of the shared tables: a *payment* is a line item with its
order (amount = extended price rounded to cents, dated by the order date,
paid by the order's customer); a *film* is a part (rating = part type), a
*store* is a supplier, a customer's *city* is its nation, its *country* the
nation's region and its *district* the nation plus market segment.

The OLAP reports are answered from the stored cells of the finest revenue
cube; only the job that stores the cells joins the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions import cents, date_key, is_weekend
from lakeworks.operators.joins import broadcast_if_small, join_dimension
from lakeworks.operators.keys import surrogate_key
from lakeworks.operators.ranking import top_k
from lakeworks.plans.common import count_rows, input_version
from lakeworks.session import output_dir, read_table
from lakeworks.sinks.files import committed, write_parquet

DEFAULT_AS_OF = dt.date(2027, 1, 1)
REVENUE = "decimal(38,2)"
CUBE_DIMENSIONS = ["day", "rating", "district", "city", "country"]
CUBE_TABLES = ["lineitem", "orders", "part", "customer", "nation", "region"]


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --------------------------------------------------------------------------- views

def payments(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per line item with a matching order: date, customer, film, store, amount."""
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice")
    heads = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    joined = lines.join(heads, lines["l_orderkey"] == heads["o_orderkey"], "inner")
    return joined.select(F.to_date("o_orderdate").alias("pay_date"), F.col("o_custkey").alias("customer"),
                         F.col("l_partkey").alias("film"), F.col("l_suppkey").alias("store"),
                         cents("l_extendedprice").alias("amount"))


def customer_geography(customer: DataFrame, nation: DataFrame, region: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Customers with city (nation), district (nation + segment) and, given regions, country."""
    geo = join_dimension(customer.select("c_custkey", "c_name", "c_nationkey", "c_mktsegment"),
                         nation.select("n_nationkey", "n_name", "n_regionkey"),
                         [("c_nationkey", "n_nationkey")])
    cols = ["c_custkey", "c_name", F.col("n_name").alias("city"),
            F.concat("n_name", F.lit(" "), "c_mktsegment").alias("district")]
    if region is not None:
        geo = join_dimension(geo, region.select("r_regionkey", "r_name"), [("n_regionkey", "r_regionkey")], how)
        cols.append(F.col("r_name").alias("country"))
    return geo.select(*cols)


def olap_view(spark: SparkSession, tables_dir: str, with_region: bool = False) -> DataFrame:
    """Payments with day, rating (part type), title, and the customer's city, district and country.

    Orders, films and customers are hashed where they are too large to
    broadcast, so that no task has to sort its share of the line items.
    """
    lineitem, orders, part, customer, nation = _t(spark, tables_dir, "lineitem", "orders", "part",
                                                  "customer", "nation")
    region = read_table(spark, tables_dir, "region") if with_region else None
    pays = payments(lineitem, broadcast_if_small(orders.select("o_orderkey", "o_custkey", "o_orderdate").hint("shuffle_hash")))
    films = part.select("p_partkey", F.col("p_type").alias("rating"), F.col("p_name").alias("title"))
    pays = join_dimension(pays, films.hint("shuffle_hash"), [("film", "p_partkey")])
    geography = customer_geography(customer, nation, region, "left")
    pays = join_dimension(pays, geography.hint("shuffle_hash"), [("customer", "c_custkey")])
    return pays.withColumnRenamed("pay_date", "day")


def _revenue(df: DataFrame, *dims: str, of: str = "amount") -> DataFrame:
    """Revenue per combination of ``dims``, from payments or, with ``of="revenue"``, from cube cells."""
    return df.groupBy(*dims).agg(F.sum(of).cast(REVENUE).alias("revenue"))


def _top_cells(cells: DataFrame, dims: list[str], k: int = 20) -> DataFrame:
    order = [F.col("revenue").desc_nulls_last()] + [F.col(d).asc_nulls_last() for d in dims]
    return top_k(cells.select(*dims, "revenue"), order, k)


_PAY = """(SELECT CAST(o.o_orderdate AS DATE) AS d, o.o_custkey AS cust, l.l_partkey AS film,
       l.l_suppkey AS store, CAST(round(l.l_extendedprice, 2) AS DECIMAL(18,2)) AS amount
     FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey)"""
_OLAP = f"""(SELECT p.d AS day, pt.p_type AS rating, pt.p_name AS title, n.n_name AS city,
       n.n_name || ' ' || c.c_mktsegment AS district, n.n_regionkey, p.amount
     FROM {_PAY} p JOIN part pt ON p.film = pt.p_partkey JOIN customer c ON p.cust = c.c_custkey
     JOIN nation n ON c.c_nationkey = n.n_nationkey)"""


def _top_sql(dims: str, order: str, where: str = "", source: str = _OLAP, k: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, {order}) AS INTEGER) AS rank, {dims}, revenue
FROM (SELECT {dims}, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM {source} v {where} GROUP BY {dims})
ORDER BY revenue DESC, {order} LIMIT {k}"""


# --------------------------------------------------------------------------- OLAP slices

def cube_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finest cells of the revenue cube: revenue and payments per day, rating, district, city and country."""
    return olap_view(spark, tables_dir, with_region=True).groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("amount").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("payments"))


def stored_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cells; computed and stored first if the tables have changed since, so reports join nothing."""
    path = output_dir(spark, tables_dir, "rental_cube", input_version(spark, tables_dir, CUBE_TABLES))
    if not committed(spark, path):
        write_parquet(cube_cells(spark, tables_dir), path)
    return spark.read.parquet(path)


def revenue_cube_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the revenue cube at its finest level, store it in place of earlier cells and return it."""
    path = output_dir(spark, tables_dir, "rental_cube", input_version(spark, tables_dir, CUBE_TABLES))
    write_parquet(cube_cells(spark, tables_dir), path)
    return spark.read.parquet(path)


REVENUE_CUBE_STORE_SQL = f"""
SELECT day, rating, district, city, r.r_name AS country, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
FROM {_OLAP} v LEFT JOIN region r ON v.n_regionkey = r.r_regionkey GROUP BY ALL
"""


def olap_base_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by day, rating and customer city; the twenty largest cells."""
    dims = ["day", "rating", "city"]
    return _top_cells(_revenue(stored_cube(spark, tables_dir), *dims, of="revenue"), dims)


OLAP_BASE_CUBE_SQL = _top_sql("day, rating, city", "day, rating, city")


def olap_slice(spark: SparkSession, tables_dir: str, rating: str = "PROMO") -> DataFrame:
    """One rating fixed: revenue by day, rating and city, twenty largest cells."""
    view = stored_cube(spark, tables_dir).filter(F.col("rating") == rating)
    cells = _revenue(view, "day", "rating", "city", of="revenue")
    order = [F.col("revenue").desc_nulls_last(), F.col("day").asc_nulls_last(), F.col("city").asc_nulls_last()]
    return top_k(cells.select("day", "rating", "city", "revenue"), order, 20)


OLAP_SLICE_SQL = _top_sql("day, rating, city", "day, city", "WHERE rating = 'PROMO'")


def olap_dice(spark: SparkSession, tables_dir: str, ratings: tuple[str, ...] = ("PROMO", "ECONOMY"),
              cities: tuple[str, ...] = ("NATION_1", "NATION_5"),
              days: tuple[int, ...] = (1, 15, 30)) -> DataFrame:
    """Several values fixed on rating, city and day of month: all matching cells."""
    view = stored_cube(spark, tables_dir).filter(
        F.col("rating").isin(*ratings) & F.col("city").isin(*cities) & F.dayofmonth("day").isin(*days))
    return _revenue(view, "day", "rating", "city", of="revenue")


OLAP_DICE_SQL = f"""
SELECT day, rating, city, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM {_OLAP} v
WHERE rating IN ('PROMO', 'ECONOMY') AND city IN ('NATION_1', 'NATION_5') AND day(day) IN (1, 15, 30)
GROUP BY day, rating, city
"""


def olap_roll_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-up from city to country: revenue by day, rating and country, twenty largest cells."""
    dims = ["day", "rating", "country"]
    return _top_cells(_revenue(stored_cube(spark, tables_dir), *dims, of="revenue"), dims)


OLAP_ROLL_UP_SQL = _top_sql("day, rating, country", "day, rating, country",
                            source=f"(SELECT v.*, r.r_name AS country FROM {_OLAP} v "
                                   "JOIN region r ON v.n_regionkey = r.r_regionkey)")


def olap_drill_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down from city to district: revenue by day, rating and district, twenty largest cells."""
    dims = ["day", "rating", "district"]
    return _top_cells(_revenue(stored_cube(spark, tables_dir), *dims, of="revenue"), dims)


OLAP_DRILL_DOWN_SQL = _top_sql("day, rating, district", "day, rating, district")


# --------------------------------------------------------------------------- groupings

def store_country_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the order month and the store's (supplier's) country."""
    lineitem, orders, supplier, nation, region = _t(spark, tables_dir, "lineitem", "orders", "supplier",
                                                    "nation", "region")
    pays = payments(lineitem, orders)
    geo = join_dimension(supplier.select("s_suppkey", "s_nationkey"),
                         nation.select("n_nationkey", "n_regionkey"), [("s_nationkey", "n_nationkey")])
    geo = join_dimension(geo, region.select("r_regionkey", "r_name"), [("n_regionkey", "r_regionkey")])
    pays = join_dimension(pays, geo.select("s_suppkey", F.col("r_name").alias("country")),
                          [("store", "s_suppkey")])
    return pays.select(F.year("pay_date").alias("year"), F.month("pay_date").cast("int").alias("month"), "country", "amount")


def revenue_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by (month, country), by month, by country and in total, in one pass."""
    pays = store_country_payments(spark, tables_dir)
    sets = [["month", "country"], ["month"], ["country"], []]
    return pays.groupingSets(sets, "month", "country").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("amount").cast(REVENUE).alias("revenue"))


_STORE_PAY = f"""(SELECT CAST(month(p.d) AS INTEGER) AS month, r.r_name AS country, p.amount
     FROM {_PAY} p JOIN supplier s ON p.store = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
     JOIN region r ON n.n_regionkey = r.r_regionkey)"""
REVENUE_GROUPING_SETS_SQL = f"""
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM {_STORE_PAY} v GROUP BY GROUPING SETS ((month, country), (month), (country), ())
"""


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month × country cube: all four groupings, totals marked by ``grouping_id``."""
    pays = store_country_payments(spark, tables_dir)
    return pays.cube("month", "country").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("amount").cast(REVENUE).alias("revenue"))


REVENUE_CUBE_SQL = f"""
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM {_STORE_PAY} v GROUP BY CUBE (month, country)
"""


def revenue_cube_by_unions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same cube as four aggregates stacked with ``unionByName``; month as text."""
    pays = store_country_payments(spark, tables_dir).withColumn("month", F.col("month").cast("string"))
    total = F.sum("amount").cast(REVENUE).alias("revenue")
    parts = [pays.groupBy("month", "country").agg(total),
             pays.groupBy("month").agg(total),
             pays.groupBy("country").agg(total),
             pays.agg(total, F.count(F.lit(1)).alias("rows")).filter("rows > 0").drop("rows")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(F.col("month").cast("string").alias("month"), F.col("country").cast("string"),
                      "revenue")


REVENUE_CUBE_BY_UNIONS_SQL = f"""
WITH v AS {_STORE_PAY}
SELECT CAST(month AS VARCHAR) AS month, country, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM v
GROUP BY month, country
UNION ALL SELECT CAST(month AS VARCHAR), NULL, CAST(sum(amount) AS DECIMAL(38,2)) FROM v GROUP BY month
UNION ALL SELECT NULL, country, CAST(sum(amount) AS DECIMAL(38,2)) FROM v GROUP BY country
UNION ALL SELECT NULL, NULL, CAST(sum(amount) AS DECIMAL(38,2)) FROM v
"""


def revenue_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by year, month and store country in reading order, each subtotal right after the lines it adds up.

    Lines are told apart by their grouping level, so a payment without a date
    or country is a line of its own and never taken for a total.  Only the
    statement's lines, a few per month, are brought together for numbering.
    """
    lines = (store_country_payments(spark, tables_dir)
             .groupingSets([["year", "month", "country"], ["year", "month"], ["year"], []], "year", "month", "country")
             .agg(F.grouping_id().alias("g"), F.sum("amount").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("n"))
             .filter("n > 0"))
    order = []
    for bit, part in ((4, "year"), (2, "month"), (1, "country")):
        order += [F.col("g").bitwiseAND(bit), F.col(part).asc_nulls_last()]
    level = F.when(F.col("g") == 7, "total").when(F.col("g") == 3, "year").when(F.col("g") == 1, "month").otherwise("country")
    return lines.select(F.row_number().over(Window.orderBy(*order)).alias("line_no"), level.alias("level"), "year", "month",
                        "country", "revenue").orderBy("line_no")


REVENUE_STATEMENT_SQL = f"""
WITH v AS (SELECT CAST(year(p.d) AS INTEGER) AS year, CAST(month(p.d) AS INTEGER) AS month, r.r_name AS country, p.amount
           FROM {_PAY} p JOIN supplier s ON p.store = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
           JOIN region r ON n.n_regionkey = r.r_regionkey),
l AS (SELECT 'country' AS level, 0 AS y, 0 AS m, 0 AS c, year, month, country, sum(amount) AS s FROM v GROUP BY year, month, country
      UNION ALL SELECT 'month', 0, 0, 1, year, month, NULL, sum(amount) FROM v GROUP BY year, month
      UNION ALL SELECT 'year', 0, 1, 1, year, NULL, NULL, sum(amount) FROM v GROUP BY year
      UNION ALL SELECT 'total', 1, 1, 1, NULL, NULL, NULL, sum(amount) FROM v HAVING count(*) > 0)
SELECT CAST(row_number() OVER (ORDER BY y, year NULLS LAST, m, month NULLS LAST, c, country NULLS LAST) AS INTEGER) AS line_no,
       level, year, month, country, CAST(s AS DECIMAL(38,2)) AS revenue FROM l ORDER BY line_no
"""


# --------------------------------------------------------------------------- star schema

def date_dimension(pays: DataFrame) -> DataFrame:
    """One row per payment date with integer key, calendar parts and weekend flag."""
    days = pays.select(F.col("pay_date").alias("date")).dropna().distinct()
    return days.select(
        date_key("date").alias("date_key"), "date", F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"), F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"), F.weekofyear("date").cast("smallint").alias("week"),
        is_weekend("date").alias("is_weekend"))


def rental_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension: one row per date with a payment."""
    lineitem, orders = _t(spark, tables_dir, "lineitem", "orders")
    return date_dimension(payments(lineitem, orders))


RENTAL_DIM_DATE_SQL = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS SMALLINT) AS year,
       CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
       CAST(day(d) AS SMALLINT) AS day, CAST(weekofyear(d) AS SMALLINT) AS week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT d FROM {_PAY} p WHERE d IS NOT NULL)
"""


def customer_dimension(customer: DataFrame, nation: DataFrame, region: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers with flattened geography; both validity dates are the load date (no history)."""
    geo = customer_geography(customer, nation, region)
    return geo.select(F.col("c_custkey").alias("customer_key"), F.col("c_custkey").alias("customer_id"),
                      F.col("c_name").alias("name"), "district", "city", "country",
                      F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def rental_dim_customer(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with flattened geography and load-date validity columns."""
    return customer_dimension(*_t(spark, tables_dir, "customer", "nation", "region"), as_of=as_of)


RENTAL_DIM_CUSTOMER_SQL = """
SELECT c.c_custkey AS customer_key, c.c_custkey AS customer_id, c.c_name AS name,
       n.n_name || ' ' || c.c_mktsegment AS district, n.n_name AS city, r.r_name AS country,
       DATE '2027-01-01' AS start_date, DATE '2027-01-01' AS end_date
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def movie_dimension(part: DataFrame) -> DataFrame:
    """One row per film (part) with title, rating, length and rental rate in cents."""
    return part.select(F.col("p_partkey").alias("movie_key"), F.col("p_partkey").alias("film_id"),
                       F.col("p_name").alias("title"), F.col("p_type").alias("rating"),
                       F.col("p_size").cast("int").alias("length"),
                       cents("p_retailprice").alias("rental_rate"))


def rental_dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie dimension built from the film table."""
    return movie_dimension(read_table(spark, tables_dir, "part"))


RENTAL_DIM_MOVIE_SQL = """
SELECT p_partkey AS movie_key, p_partkey AS film_id, p_name AS title, p_type AS rating,
       CAST(p_size AS INTEGER) AS length, CAST(round(p_retailprice, 2) AS DECIMAL(18,2)) AS rental_rate
FROM part
"""


def store_dimension(supplier: DataFrame, nation: DataFrame, region: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stores (suppliers) with city, country and manager name."""
    geo = join_dimension(supplier.select("s_suppkey", "s_name", "s_nationkey"),
                         nation.select("n_nationkey", "n_name", "n_regionkey"), [("s_nationkey", "n_nationkey")])
    geo = join_dimension(geo, region.select("r_regionkey", "r_name"), [("n_regionkey", "r_regionkey")])
    return geo.select(F.col("s_suppkey").alias("store_key"), F.col("s_suppkey").alias("store_id"),
                      F.col("s_name").alias("manager_name"), F.col("n_name").alias("city"),
                      F.col("r_name").alias("country"), F.lit(as_of).alias("start_date"),
                      F.lit(as_of).alias("end_date"))


def rental_dim_store(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store dimension with geography and manager name."""
    return store_dimension(*_t(spark, tables_dir, "supplier", "nation", "region"), as_of=as_of)


RENTAL_DIM_STORE_SQL = """
SELECT s.s_suppkey AS store_key, s.s_suppkey AS store_id, s.s_name AS manager_name, n.n_name AS city,
       r.r_name AS country, DATE '2027-01-01' AS start_date, DATE '2027-01-01' AS end_date
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def sales_fact(pays: DataFrame) -> DataFrame:
    """One row per payment (equal payments are not merged) with a unique sales key."""
    rows = pays.select(date_key("pay_date").alias("date_key"), F.col("customer").alias("customer_key"),
                       F.col("film").alias("movie_key"), F.col("store").alias("store_key"),
                       F.col("amount").cast("decimal(18,2)").alias("sales_amount"))
    return surrogate_key(rows, "sales_key")


def rental_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact: one row per payment with date, customer, movie and store keys and the amount."""
    lineitem, orders = _t(spark, tables_dir, "lineitem", "orders")
    return sales_fact(payments(lineitem, orders))


def star_tables(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five star tables, by table name."""
    lineitem, orders, customer, part, supplier, nation, region = _t(
        spark, tables_dir, "lineitem", "orders", "customer", "part", "supplier", "nation", "region")
    pays = payments(lineitem, orders)
    return {"dim_date": date_dimension(pays), "dim_customer": customer_dimension(customer, nation, region, as_of),
            "dim_movie": movie_dimension(part), "dim_store": store_dimension(supplier, nation, region, as_of),
            "fact_sales": sales_fact(pays)}


def orphan_fact_rows(fact: DataFrame, customers: DataFrame, movies: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact rows with a customer, movie or store key missing from its dimension."""
    def hits(dim: DataFrame, key: str, flag: str) -> DataFrame:
        return dim.select(F.col(key).alias(f"{flag}_key"), F.lit(True).alias(flag)).distinct()

    marked = join_dimension(fact, hits(customers, "customer_key", "c_hit"), [("customer_key", "c_hit_key")], "left")
    marked = join_dimension(marked, hits(movies, "movie_key", "m_hit"), [("movie_key", "m_hit_key")], "left")
    marked = join_dimension(marked, hits(stores, "store_key", "s_hit"), [("store_key", "s_hit_key")], "left")
    return marked.filter(F.col("c_hit").isNull() | F.col("m_hit").isNull() | F.col("s_hit").isNull())


def rental_star_load(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build and write the whole rental star, replacing earlier contents; report sizes and orphan keys.

    The fact is written first and the date dimension is taken from its date
    keys, so line items are joined to orders once.
    """
    written = {}

    def write(name: str, df: DataFrame) -> None:
        path = output_dir(spark, tables_dir, "rental", name)
        write_parquet(df, path)
        written[name] = spark.read.parquet(path)

    tables = star_tables(spark, tables_dir, as_of)
    write("fact_sales", tables["fact_sales"])
    fact_days = written["fact_sales"].select(
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("pay_date"))
    write("dim_date", date_dimension(fact_days))
    for name in ("dim_customer", "dim_movie", "dim_store"):
        write(name, tables[name])
    written = {name: written[name] for name in ("dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales")}
    counts = count_rows("table_name", written)
    orphans = orphan_fact_rows(written["fact_sales"], written["dim_customer"], written["dim_movie"],
                               written["dim_store"]).agg(F.count(F.lit(1)).alias("n"))
    orphan_row = orphans.select(F.lit("fact_sales").alias("o_table"), F.col("n").cast("bigint").alias("o_n"))
    return (counts.join(F.broadcast(orphan_row), counts["table_name"] == orphan_row["o_table"], "left")
            .select("table_name", "row_count", F.coalesce("o_n", F.lit(0)).cast("bigint").alias("orphan_keys")))


# --------------------------------------------------------------------------- reports

def top_districts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten districts with the most customer addresses."""
    customer, nation = _t(spark, tables_dir, "customer", "nation")
    counts = (customer_geography(customer, nation).groupBy("district")
              .agg(F.count(F.lit(1)).alias("addresses")))
    return top_k(counts, [F.col("addresses").desc_nulls_last(), F.col("district").asc_nulls_last()], k)


TOP_DISTRICTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY addresses DESC, district) AS INTEGER) AS rank, district, addresses
FROM (SELECT n.n_name || ' ' || c.c_mktsegment AS district, count(*) AS addresses
      FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY 1)
ORDER BY addresses DESC, district LIMIT 10
"""


def top_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten film titles with the most revenue (titles grouped by text)."""
    lineitem, orders, part = _t(spark, tables_dir, "lineitem", "orders", "part")
    pays = join_dimension(payments(lineitem, orders), part.select("p_partkey", F.col("p_name").alias("title")),
                          [("film", "p_partkey")])
    return top_k(_revenue(pays, "title"), [F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_last()], k)


TOP_TITLES_SQL = _top_sql("title", "title", source=f"(SELECT pt.p_name AS title, p.amount FROM {_PAY} p "
                                                   "JOIN part pt ON p.film = pt.p_partkey)", k=10)


def top_cities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten customer cities with the most revenue."""
    lineitem, orders, customer, nation = _t(spark, tables_dir, "lineitem", "orders", "customer", "nation")
    pays = join_dimension(payments(lineitem, orders), customer_geography(customer, nation),
                          [("customer", "c_custkey")])
    return top_k(_revenue(pays, "city"), [F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_last()], k)


TOP_CITIES_SQL = _top_sql("city", "city", source=f"""(SELECT n.n_name AS city, p.amount FROM {_PAY} p
    JOIN customer c ON p.cust = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey)""", k=10)


def revenue_by_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Revenue by month number with years merged; the ten best months."""
    lineitem, orders = _t(spark, tables_dir, "lineitem", "orders")
    pays = payments(lineitem, orders).withColumn("month", F.month("pay_date").cast("int"))
    return top_k(_revenue(pays, "month"), [F.col("revenue").desc_nulls_last(), F.col("month").asc_nulls_last()], k)


REVENUE_BY_MONTH_SQL = _top_sql("month", "month", source=f"(SELECT CAST(month(d) AS INTEGER) AS month, amount "
                                                         f"FROM {_PAY} p)", k=10)


def revenue_3nf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by title, customer city and month, joining the normalised tables."""
    view = olap_view(spark, tables_dir).withColumn("month", F.month("day").cast("int"))
    return _revenue(view, "title", "city", "month").orderBy(*[F.col(c).asc_nulls_last() for c in ("title", "city", "month")])


REVENUE_3NF_SQL = f"""
SELECT title, city, CAST(month(day) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM {_OLAP} v GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def revenue_from_star(fact: DataFrame, movies: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by title, city and month from the star; equals the normalised report.

    The month is part of the fact's date key (yyyymmdd), so the date
    dimension need not be joined.  A payment without a date keeps its revenue
    under an unknown (NULL) month.
    """
    m = movies.select(F.col("movie_key").alias("m_key"), "title")
    c = customers.select(F.col("customer_key").alias("c_key"), "city")
    joined = join_dimension(fact, m, [("movie_key", "m_key")])
    joined = join_dimension(joined, c, [("customer_key", "c_key")])
    month = F.floor(F.col("date_key") / 100) % 100
    return (joined.groupBy("title", "city", month.cast("int").alias("month"))
            .agg(F.sum("sales_amount").cast(REVENUE).alias("revenue"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in ("title", "city", "month")]))


def revenue_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by title, city and month from the star schema."""
    star = star_tables(spark, tables_dir)
    return revenue_from_star(star["fact_sales"], star["dim_movie"], star["dim_customer"])


REVENUE_STAR_SQL = REVENUE_3NF_SQL


def customer_spend(spark: SparkSession, tables_dir: str, customer: int = 2) -> DataFrame:
    """Total spend of one customer; no row when the customer has no payments."""
    lineitem, orders = _t(spark, tables_dir, "lineitem", "orders")
    pays = payments(lineitem, orders.filter(F.col("o_custkey") == customer))
    return pays.groupBy(F.col("customer").alias("customer_key")).agg(
        F.sum("amount").cast(REVENUE).alias("total"))


CUSTOMER_SPEND_SQL = f"""
SELECT cust AS customer_key, CAST(sum(amount) AS DECIMAL(38,2)) AS total FROM {_PAY} p WHERE cust = 2 GROUP BY 1
"""


def movie_languages(films: DataFrame, languages: DataFrame) -> DataFrame:
    """Films with their language (required) and original language (optional).

    The language table plays two roles: an inner join for the language and a
    left join for the original language, which may be NULL or unknown.
    """
    lang = languages.select(F.col("language_id").alias("l_id"), F.col("name").alias("language"))
    orig = languages.select(F.col("language_id").alias("o_id"), F.col("name").alias("original_language"))
    joined = join_dimension(films, lang, [("language_id", "l_id")], "inner")
    joined = join_dimension(joined, orig, [("original_language_id", "o_id")], "left")
    return joined.select(F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
                         "language", "original_language", "rental_duration", "length", "rating", "special_features")


def dim_movie_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie dimension with the names of each film's language and original language."""
    return movie_languages(*_t(spark, tables_dir, "films", "languages"))


DIM_MOVIE_LANGUAGES_SQL = """
SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year, l.name AS language,
       o.name AS original_language, f.rental_duration, f.length, f.rating, f.special_features
FROM films f JOIN languages l ON l.language_id = f.language_id
LEFT JOIN languages o ON o.language_id = f.original_language_id
"""
