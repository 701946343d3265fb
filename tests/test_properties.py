"""Property tests: text parsing agrees with Python's parsers on generated values."""

import csv
import io
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeworks.functions import whole_number
from lakeworks.sources.text import csv_field_count, csv_fields, json_leftover, json_objects

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

number_text = st.one_of(
    st.integers(-2 ** 70, 2 ** 70).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
    st.text(alphabet="0123456789.eE+- x", max_size=8))


def _expected_whole(text, bits):
    try:
        d = Decimal(text.strip())
    except Exception:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    n = int(d)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=20))
def test_whole_number_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(whole_number("v", "int"), whole_number("v", "bigint")).collect()]
    for v, (as_int, as_long) in zip(values, got):
        assert as_long == _expected_whole(v, 64), v
        assert as_int == _expected_whole(v, 32), v


field = st.text(alphabet=st.sampled_from(list('ab ,"é\'x1') + ["ü", "中"]), min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.lists(field, min_size=3, max_size=3), min_size=1, max_size=10))
def test_csv_fields_match_python_csv(spark, rows):
    lines = []
    for row in rows:
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "t string")
    got = df.select(csv_fields(F.col("t"), ["a", "b", "c"]).alias("f"), csv_field_count(F.col("t")).alias("n")) \
        .collect()
    for row, r in zip(rows, got):
        assert [r["f"]["a"], r["f"]["b"], r["f"]["c"]] == row
        assert r["n"] == 3


json_value = st.one_of(st.none(), st.integers(-10 ** 6, 10 ** 6), st.booleans(),
                       st.text(alphabet=st.sampled_from(list('ab{}[]"\\:, é')), max_size=8))
json_obj = st.dictionaries(st.text(alphabet="abcXYZ", min_size=1, max_size=4), json_value, max_size=4)


@SETTINGS
@given(st.lists(json_obj, min_size=0, max_size=4), st.integers(0, 20), st.booleans())
def test_json_objects_match_python_decoder(spark, objs, cut, spaced):
    sep = " " if spaced else ""
    whole = sep.join(json.dumps(o, ensure_ascii=False) for o in objs)
    tail = json.dumps({"k": "cut}{off"})[:cut] if cut else ""
    tail = tail if not tail.endswith("}") else tail[:-1]
    line = whole + tail
    got = spark.createDataFrame([(line,)], "t string").select(
        json_objects(F.col("t")).alias("o"), json_leftover(F.col("t")).alias("rest")).first()
    assert [json.loads(o) for o in got["o"]] == objs
    assert got["rest"] == tail.strip()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["free", "paid"])),
                         min_size=1, max_size=8), min_size=1, max_size=3))
def test_upserts_in_batches_equal_one_upsert(spark, tmp_path_factory, batches):
    from lakeworks.sinks.files import upsert_by_key
    # Made-up user rows (user, time, level); times are made unique within a user so "latest" is defined.
    seen, clean = set(), []
    for batch in batches:
        rows = [(u, t, lvl) for u, t, lvl in batch if (u, t) not in seen and not seen.add((u, t))]
        if rows:
            clean.append(rows)
    if not clean:
        return
    base = tmp_path_factory.mktemp("upsert")
    for batch in clean:  # any batch order: the latest time wins, whenever it arrives
        result = upsert_by_key(spark, str(base / "batched"), spark.createDataFrame(batch, "u int, t int, level string"),
                               ["u"], ["t"])
    everything = spark.createDataFrame([r for b in clean for r in b], "u int, t int, level string")
    once = upsert_by_key(spark, str(base / "once"), everything, ["u"], ["t"])
    latest = {}
    for u, t, lvl in (r for b in clean for r in b):
        if u not in latest or t > latest[u][0]:
            latest[u] = (t, lvl)
    assert sorted(map(tuple, once.collect())) == sorted((u, t, lvl) for u, (t, lvl) in latest.items())
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, once.collect()))
