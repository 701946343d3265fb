"""Physical plans: pruning, pushdown, co-located joins, no Python rows and no cartesian products."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import charts, events, inventory, lake, music, orders, rental, ssb, staging, trips


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PURE_QUERIES = [
    charts.weekly_song_chart, charts.also_played_songs, events.session_plays_lookup, staging.stage_song_json,
    trips.trip_csv_load, lake.customer_reading_activity, rental.dim_movie_languages,
    events.plays_by_hour, events.top_artist, events.downgrade_phase, events.plays_between_home_visits,
    events.song_title_counts, events.song_length_profile, events.female_user_count, events.anonymous_session_pages,
    events.pages_never_visited_anonymously, events.approx_daily_listeners, events.log_late_arrivals,
    events.event_csv_type_check, events.event_csv_rejects, events.session_summary, events.artist_reach,
    events.churn_profile, events.level_changes, staging.log_load_rejects, staging.stage_log_json_paths,
    music.fact_songplays, music.dim_users, music.dim_songs, music.dim_artists, music.dim_time, music.dim_songs_played,
    music.dim_artists_played, music.dim_users_all, music.dim_time_all, music.fact_songplays_matched,
    music.songplay_id_repeats, music.songplays_null_counts, music.approx_catalog_size,
    lake.research_readings_without_pii, lake.orphan_device_readings, lake.shared_customer_emails,
    lake.consent_profile, lake.parse_customer_exports,
    rental.olap_base_cube, rental.olap_slice, rental.olap_dice, rental.olap_roll_up, rental.olap_drill_down,
    rental.revenue_grouping_sets, rental.revenue_cube, rental.revenue_cube_by_unions, rental.rental_dim_date,
    rental.rental_dim_customer, rental.rental_dim_movie, rental.rental_dim_store, rental.rental_fact_sales,
    rental.top_districts, rental.top_titles, rental.top_cities, rental.revenue_by_month, rental.revenue_3nf,
    rental.revenue_star, rental.customer_spend, rental.revenue_statement, rental.revenue_cube_store,
    ssb.ssb_one_dim, ssb.ssb_two_dim, ssb.ssb_drill,
    orders.order_amounts, orders.order_totals_by_priority, orders.big_spenders,
    trips.station_routes, inventory.table_row_counts,
]


@pytest.mark.parametrize("query", PURE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_and_no_cartesian_product(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(events.plays_by_hour(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<page:string,ts:bigint>"]
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_date_and_quantity_filters_reach_the_scans(spark, sf001):
    plan = _plan(ssb.ssb_one_dim(spark, sf001, layout="plain"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(o_orderdate", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(l_quantity,24", plan)


def test_bucketed_layout_joins_without_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ssb.ssb_same_dist(spark, sf001, layout="tuned"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert not re.search(r"hashpartitioning\((lo_partkey|p_partkey)", plan)


@pytest.mark.parametrize("query", [events.downgrade_phase, events.level_changes,
                                   events.plays_between_home_visits], ids=lambda q: q.__name__)
def test_per_user_windows_are_split_by_time_bucket(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert re.search(r"hashpartitioning\(userId#\d+, __b#\d+", plan)
    windows = re.findall(r"\(\d+\) Window\nInput[^\n]*\nArguments: [^\n]*\], \[([^\]]*)\]", plan)
    assert windows and all(spec.strip() for spec in windows)


def test_session_lookup_follows_the_log_and_reads_few_buckets(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/song_log.parquet")
    wanted = [r[0] for r in log.filter("artist is not null").select("sessionId").distinct().limit(2).collect()]
    log.filter(F.col("sessionId") != wanted[0]).write.parquet(f"{tmp_path}/song_log.parquet")
    before = events.session_plays_lookup(spark, str(tmp_path), [*wanted, wanted[1], -1]).collect()
    assert {r["sessionId"] for r in before} == {wanted[1]}
    log.filter(F.col("sessionId") == wanted[0]).write.mode("append").parquet(f"{tmp_path}/song_log.parquet")
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        rows = events.session_plays_lookup(spark, str(tmp_path), wanted[:1])
        assert "SelectedBucketsCount: 1 out of" in _plan(rows)
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert {r["sessionId"] for r in rows.collect()} == {wanted[0]}
    assert events.session_plays_lookup(spark, str(tmp_path), []).count() == 0


def test_backfill_reads_only_the_folders_of_its_hours(spark, sf0001):
    hours = music.hours_between(music.log_by_file_hour(spark, sf0001), "2026-11-10 00:00", "2026-11-11 00:00")
    assert re.search(r"PartitionFilters: \[[^\]]*file_hour#\d+L >= ", _plan(hours))


@pytest.mark.parametrize("report", [rental.olap_base_cube, rental.olap_slice, rental.olap_dice, rental.olap_roll_up, rental.olap_drill_down])
def test_cube_reports_join_no_tables(spark, sf0001, report):
    plan = _plan(report(spark, sf0001))
    assert "Join" not in plan and "lineitem" not in plan and "rental_cube" in plan
