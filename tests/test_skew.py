"""A key holding a third of the rows is spread over many tasks by the skew-aware operators."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.joins import skew_safe_join
from lakeworks.operators.windows import count_at_or_after
from lakeworks.plans.lake import orphan_device_readings
from lakeworks.plans.rental import cube_cells
from lakeworks.sinks.files import write_keyed_table

ROWS = 30000


@pytest.fixture()
def static_plans(spark):
    """Plans without adaptive re-partitioning, so task sizes show the operator's own layout."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        yield spark
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def _events(spark):
    # Made-up events: user "hot" has a third of the rows, the rest spread over 1000 users.
    ids = spark.range(ROWS)
    user = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 1000).cast("string")))
    return ids.select(user.alias("user"), (F.col("id") * 997 % 5_000_000).alias("ts"),
                      F.when(F.col("id") % 50 == 0, F.lit("Submit Downgrade")).otherwise(F.lit("NextSong")).alias("page"))


def _largest_task_share(df) -> float:
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_a_hot_key(static_plans):
    spark = static_plans
    big = _events(spark)
    users = big.select(F.col("user").alias("u")).distinct()
    plain = big.join(users, big["user"] == users["u"])
    salted = skew_safe_join(big, users, [("user", "u")], "inner", max_broadcast_rows=0, salt_buckets=16)
    assert plain.count() == salted.count() == ROWS
    assert _largest_task_share(plain) > 0.3
    assert _largest_task_share(salted) < 0.2  # salts may share a partition; far below the hot third


def test_rows_without_a_hot_key_are_not_copied_or_sorted(static_plans, capsys):
    users = static_plans.range(1000).select(F.col("id").alias("u"))
    even = static_plans.range(ROWS).select((F.col("id") % 1000).alias("user"))
    joined = skew_safe_join(even, users, [("user", "u")], "inner", max_broadcast_rows=0)
    joined.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Sort" not in plan
    assert joined.count() == ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_only_rows_of_frequent_keys_are_broadcast(spark, how, capsys):
    # Made-up plays: one song has half of them, some have no song; every third song is missing from the other side.
    plays = spark.range(6000).select("id", F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 7 > 0, F.col("id")).alias("song"))
    songs = spark.range(6000).filter("id % 3 > 0").select(F.col("id").alias("s"), F.col("id").cast("string").alias("title"))
    joined = skew_safe_join(plays, songs, [("song", "s")], how, max_broadcast_rows=1500)
    joined.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" in plan and "Generate" not in plan
    plain = plays.join(songs, plays["song"] == songs["s"], how)
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_readings_are_reduced_to_their_owners_before_the_check(static_plans, tmp_path, capsys):
    # Made-up readings of one user and one device, neither of them known.
    static_plans.createDataFrame([("a@x", "s1")], "email string, serialNumber string").write.parquet(f"{tmp_path}/customer_landing.parquet")
    static_plans.range(500).selectExpr("'b@x' user").write.parquet(f"{tmp_path}/accelerometer_landing.parquet")
    static_plans.range(300).selectExpr("'s2' serialNumber").write.parquet(f"{tmp_path}/step_trainer_landing.parquet")
    orphans = orphan_device_readings(static_plans, str(tmp_path))
    orphans.explain()
    assert "Generate" not in capsys.readouterr().out
    assert dict(map(tuple, orphans.collect())) == {"accelerometer_landing": 500, "step_trainer_landing": 300}


def test_time_bucketed_window_spreads_a_hot_user(static_plans):
    spark = static_plans
    phases = count_at_or_after(_events(spark), ["user"], "ts", F.col("page") == "Submit Downgrade", "phase",
                               bucket_ms=100_000)
    assert phases.count() == ROWS
    assert _largest_task_share(phases) < 0.12


def test_hot_bucket_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        rows = _events(spark).withColumn("note", F.sha2(F.col("ts").cast("string"), 256))
        table = write_keyed_table(spark, rows, "skew_test_events", str(tmp_path / "t"), ["user"], ["user", "ts"], 4)
        hot = {os.path.basename(r[0]) for r in
               table.filter("user = 'hot'").select("_metadata.file_path").distinct().collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert table.count() == ROWS
    assert len(hot) > 1
    assert len({name.split("_")[1].split(".")[0] for name in hot}) == 1  # files of one bucket


def test_cube_joins_do_not_sort_the_line_items(static_plans, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cube_cells(static_plans, sf0001).explain()
    assert out.getvalue().count("ShuffledHashJoin") == 3
