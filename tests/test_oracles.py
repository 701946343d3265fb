"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the small odd copy (NULLs, repeated rows
and repeated keys).
"""

import os

import pytest

from lakeworks.plans import charts, events, inventory, lake, music, orders, rental, ssb, trips
from tests.oracle import assert_same_rows

MODULES = [charts, events, inventory, lake, music, orders, rental, ssb, trips]
ORDERED = {"revenue_3nf", "revenue_star", "ssb_drill", "ssb_same_dist", "session_plays_lookup",
           "revenue_statement"}
# Approximate distinct counts may differ from the exact SQL by up to 5%.
TOLERANCE = {"approx_daily_listeners": 0.05}
PAIRS = sorted((m.__name__.rsplit(".", 1)[1], name[:-4].lower())
               for m in MODULES for name in dir(m)
               if name.endswith("_SQL") and not name.startswith("_")
               and callable(getattr(m, name[:-4].lower(), None)))


def _run(spark, tables, module_name, query):
    module = next(m for m in MODULES if m.__name__.endswith(module_name))
    df = getattr(module, query)(spark, tables)
    sql = getattr(module, query.upper() + "_SQL")
    assert_same_rows(df, tables, sql, ordered=query in ORDERED, rel=TOLERANCE.get(query, 1e-9))


@pytest.mark.parametrize("module_name,query", PAIRS)
def test_matches_sql_sf001(spark, sf001, module_name, query):
    _run(spark, sf001, module_name, query)


@pytest.mark.parametrize("module_name,query", PAIRS)
def test_matches_sql_odd_rows(spark, module_name, query):
    _run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), module_name, query)
