"""Operators on small invented rows, each compared with a brute-force Python version."""

import contextlib
import datetime as dt
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from lakeworks.functions import (cents, date_key, date_parts, epoch_ms_to_date, epoch_ms_to_hour_of_day,
                                 epoch_ms_to_timestamp, is_weekend, play_id, whole_number)
from lakeworks.operators.joins import has_at_most, skew_safe_join
from lakeworks.operators.keys import dedupe_by_key, dense_surrogate_key, latest_per_key, surrogate_key
from lakeworks.operators.quality import (DataQualityError, has_rows_check, null_counts, raise_on_failure,
                                         table_checks)
from lakeworks.operators.ranking import rows_with_max, top_k
from lakeworks.operators.windows import count_at_or_after, count_up_to, previous_value
from lakeworks.sinks.files import append_new_keys, upsert_by_key


# --------------------------------------------------------------------------- functions

def test_whole_number_accepts_only_whole_values(spark):
    values = ["12", " 7 ", "1793491234567.0", "1.79349E+12", "1.5", "", "abc", None, "-3", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_number("v", "int")).collect()]
    assert got == [12, 7, None, None, None, None, None, None, -3, None]
    got = [r[0] for r in df.select(whole_number("v", "bigint")).collect()]
    assert got[2:4] == [1793491234567, 1793490000000] and got[9] == 99999999999


def test_epoch_and_calendar_parts(spark):
    # Invented instants: a Sunday, the last day of 2026 (ISO week 53), 2018-12-31 (ISO week 1).
    instants = [dt.datetime(2026, 11, 1, 23, 59, 59, 999000), dt.datetime(2026, 12, 31, 5, 0, 0),
                dt.datetime(2018, 12, 31, 0, 0, 1)]
    ms = [int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for t in instants]
    df = spark.createDataFrame([(m,) for m in ms], "ts long")
    start = epoch_ms_to_timestamp("ts")
    rows = df.select(start.alias("t"), epoch_ms_to_hour_of_day("ts").alias("h"), epoch_ms_to_date("ts").alias("d"),
                     *[c.alias(n) for n, c in date_parts(start).items()]).collect()
    assert rows[0]["t"] == dt.datetime(2026, 11, 1, 23, 59, 59) and rows[0]["weekday"] == 0
    assert rows[0]["h"] == 23 and rows[0]["d"] == dt.date(2026, 11, 1)
    assert rows[1]["week"] == 53 and rows[1]["weekday"] == 4
    assert rows[2]["week"] == 1 and rows[2]["year"] == 2018


def test_play_id_is_md5_of_session_and_second(spark):
    df = spark.createDataFrame([(338, 1793491234567)], "s int, ts long")
    got = df.select(play_id("s", epoch_ms_to_timestamp("ts"))).first()[0]
    assert got == hashlib.md5(b"3382026-11-01 00:00:34").hexdigest()


def test_date_key_weekend_and_cents(spark):
    df = spark.createDataFrame([(dt.date(2017, 2, 15), 35.214), (dt.date(2026, 11, 7), 0.125)], "d date, a double")
    rows = df.select(date_key("d"), is_weekend("d"), cents("a")).collect()
    assert [r[0] for r in rows] == [20170215, 20261107]
    assert [r[1] for r in rows] == [False, True]
    assert str(rows[0][2]) == "35.21"


# --------------------------------------------------------------------------- windows

def _random_events(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 5)}"
        rows.append((user, rnd.randint(0, 50) * 7, rnd.randint(1, 3), rnd.randint(0, 9),
                     rnd.choice(["Home", "NextSong", "NextSong", "Submit Downgrade", "About"])))
    rows += rows[:20]
    return rows


@pytest.mark.parametrize("bucket_ms", [1, 10, 100000])
def test_count_at_or_after_matches_brute_force(spark, bucket_ms):
    rows = _random_events(1)
    df = spark.createDataFrame(rows, "u string, ts long, s int, i int, page string")
    got = sorted(tuple(r) for r in count_at_or_after(df, ["u"], "ts", (F.col("page") == "Submit Downgrade"),
                                                     "phase", bucket_ms=bucket_ms).collect())
    expected = sorted(r + (sum(1 for o in rows if o[0] == r[0] and o[4] == "Submit Downgrade" and o[1] >= r[1]),)
                      for r in rows)
    assert got == expected


@pytest.mark.parametrize("bucket_ms", [1, 10, 100000])
def test_count_up_to_matches_brute_force(spark, bucket_ms):
    rows = _random_events(2)
    df = spark.createDataFrame(rows, "u string, ts long, s int, i int, page string")
    got = count_up_to(df, ["u"], "ts", ["s", "i", "page"], F.col("page") == "Home", "seg", bucket_ms=bucket_ms)
    # Segment sizes (plays per user and segment) do not depend on how equal rows are ordered.
    got_counts = sorted(tuple(r) for r in got.groupBy("u", "seg").agg(
        F.count_if(F.col("page") == "NextSong").alias("n")).collect())
    expected = {}
    for user in {r[0] for r in rows}:
        seg = 0
        for r in sorted(o for o in rows if o[0] == user):  # by ts, session, item, page
            seg += r[4] == "Home"
            expected[(user, seg)] = expected.get((user, seg), 0) + (r[4] == "NextSong")
    assert got_counts == sorted((u, s, n) for (u, s), n in expected.items())


# --------------------------------------------------------------------------- joins

@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_rows", [0, 1000])
def test_skew_safe_join_equals_plain_join(spark, how, max_rows):
    rnd = random.Random(3)
    big = spark.createDataFrame([(rnd.choice(["hot", "hot", "a", "b", None, "z"]), i) for i in range(300)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("q", 5)], "sk string, w int")
    got = skew_safe_join(big, small, [("k", "sk")], how, max_broadcast_rows=max_rows, salt_buckets=7)
    plain = big.join(small, big["k"] == small["sk"], how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


# --------------------------------------------------------------------------- keys, ranking

def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, None)], "k int, t int, v string")
    assert sorted(map(tuple, latest_per_key(df, ["k"], ["t"], ["v"]).collect())) == [(1, 30, "c"), (2, 5, None)]
    assert sorted(map(tuple, dedupe_by_key(df, ["k"], ["t"]).collect())) == [(1, 10, "a"), (2, 5, None)]


def test_surrogate_keys_are_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.lit(1))
    keys = [r[0] for r in surrogate_key(df, "sk", start=100).select("sk").collect()]
    assert len(set(keys)) == 1000 and min(keys) >= 100


def test_top_k_and_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", 1)], "n string, m int")
    got = top_k(df, [F.col("m").desc(), F.col("n").asc()], 3).collect()
    assert [(r["rank"], r["n"]) for r in got] == [(1, "b"), (2, "c"), (3, "a")]
    assert sorted(r["n"] for r in rows_with_max(df, "m").collect()) == ["b", "c"]


# --------------------------------------------------------------------------- writers

def test_upsert_is_repeatable_and_batches_compose(spark, tmp_path):
    schema = "k int, t int, v string"
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "x")], schema)
    second = spark.createDataFrame([(1, 2, "b"), (3, 1, "y"), (2, 0, "old")], schema)
    path = str(tmp_path / "users")
    upsert_by_key(spark, path, first, ["k"], ["t"])
    after = upsert_by_key(spark, path, second, ["k"], ["t"])
    assert sorted(map(tuple, after.collect())) == [(1, 2, "b"), (2, 1, "x"), (3, 1, "y")]
    again = upsert_by_key(spark, path, second, ["k"], ["t"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))
    once = upsert_by_key(spark, str(tmp_path / "once"), first.unionByName(second), ["k"], ["t"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, after.collect()))


def test_upsert_rewrites_only_the_parts_of_changed_keys(spark, tmp_path):
    path = str(tmp_path / "users")
    files = lambda: {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    upsert_by_key(spark, path, spark.range(200).selectExpr("id as k", "1 as t", "'a' as v"), ["k"], ["t"], parts=8)
    before = files()
    change = spark.createDataFrame([(7, 2, "b"), (8, 0, "old")], "k long, t int, v string")
    after = upsert_by_key(spark, path, change, ["k"], ["t"], parts=8)
    assert after.count() == 200 and after.filter("v = 'b'").count() == 1 and after.filter("v = 'old'").count() == 0
    kept = before.keys() & files().keys()
    assert all(before[f] == files()[f] for f in kept) and len({f.rsplit("/", 2)[1] for f in kept}) == 7
    assert len({f.rsplit("/", 2)[1] for f in files()}) == 8 and len(files()) < len(before) + 2
    now = files()
    upsert_by_key(spark, path, change, ["k"], ["t"], parts=8)
    assert files() == now


def test_append_new_keys_skips_known_ids(spark, tmp_path):
    path = str(tmp_path / "facts")
    rows = spark.createDataFrame([("p1", 1), ("p1", 2), ("p2", 3)], "id string, v int")
    assert append_new_keys(spark, rows, path, "id").count() == 3
    more = spark.createDataFrame([("p1", 9), ("p3", 4)], "id string, v int")
    assert sorted(map(tuple, append_new_keys(spark, more, path, "id").collect())) == [
        ("p1", 1), ("p1", 2), ("p2", 3), ("p3", 4)]


# --------------------------------------------------------------------------- quality

def test_quality_checks_report_and_fail(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "a int, b string")
    report = table_checks(df, "t", ["a", "b"])
    assert {r["check"]: (r["observed"], r["passed"]) for r in report.collect()} == {
        "t_has_rows": (2, True), "t_null_a": (1, False), "t_null_b": (1, False)}
    with pytest.raises(DataQualityError, match="t_null_a, t_null_b"):
        raise_on_failure(report)
    empty = spark.createDataFrame([], "a int")
    with pytest.raises(DataQualityError, match="empty_has_rows"):
        raise_on_failure(has_rows_check(empty, "empty_has_rows"))
    assert {r[0]: r[1] for r in null_counts(df).collect()} == {"a": 1, "b": 1}


def test_dense_surrogate_keys_are_consecutive(spark):
    df = spark.range(0, 997, numPartitions=6).withColumn("x", F.col("id") % 7).repartition(5, "x")
    keyed = dense_surrogate_key(df, "sk", start=10)
    keys = sorted(r[0] for r in keyed.select("sk").collect())
    assert keys == list(range(10, 10 + 997))
    assert sorted(r[0] for r in keyed.select("id").collect()) == list(range(997))


def test_describe_matches_pandas(spark):
    import pandas as pd
    from lakeworks.operators.profile import describe
    pdf = pd.DataFrame({"a": [1.0, 2.0, None, 4.0], "b": [10, 10, 10, 11]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b long")
    got = {r["column_name"]: r for r in describe(df, ["a", "b"]).collect()}
    for c in ["a", "b"]:
        s = pdf[c].dropna()
        assert got[c]["count"] == len(s)
        assert abs(got[c]["mean"] - s.mean()) < 1e-12 and abs(got[c]["stddev"] - s.std()) < 1e-12
        assert (got[c]["min"], got[c]["max"]) == (s.min(), s.max())


@pytest.mark.parametrize("bucket_ms", [1, 10, 100000])
def test_previous_value_matches_brute_force(spark, bucket_ms):
    rnd = random.Random(4)
    # Made-up events; no two rows of a user share (ts, s, i), so the order is total.
    rows = []
    for n in range(300):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 4)}"
        rows.append((user, rnd.randint(0, 60) * 5, n, rnd.choice(["free", "paid", None])))
    df = spark.createDataFrame(rows, "u string, ts long, i int, level string")
    got = sorted(tuple(r) for r in previous_value(df, ["u"], "ts", ["i"], "level", "prev",
                                                  bucket_ms=bucket_ms).collect())
    expected = []
    for user in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2]))
        expected += [r + (ordered[k - 1][3] if k else None,) for k, r in enumerate(ordered)]
    assert got == sorted(expected)


def test_explicit_broadcast_respects_a_session_that_turned_it_off(spark):
    from lakeworks.operators.joins import join_dimension
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "d")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            join_dimension(fact, dim, [("k", "d")]).explain()
        assert "BroadcastHashJoin" not in out.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        join_dimension(fact, dim, [("k", "d")]).explain()
    assert "BroadcastHashJoin" in out.getvalue()


def test_few_rows_with_very_long_values_are_not_broadcast(spark):
    titles = spark.range(20).select("id", F.repeat(F.lit("é"), 500).alias("title"))
    assert has_at_most(titles, 20) and not has_at_most(titles, 19)
    assert has_at_most(titles, 20, size=20 * 1016) and not has_at_most(titles, 20, size=20 * 1016 - 1)
    assert has_at_most(titles.select(F.lit(None).cast("string").alias("title")), 20, size=160)
