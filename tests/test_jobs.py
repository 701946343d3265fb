"""Job-level invariants: consent, repeatability, equal routes to one answer, failing checks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.quality import DataQualityError
from lakeworks.plans import events, lake, music, rental, trips
from lakeworks.session import output_dir, read_table


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_no_reading_of_a_non_consenting_customer_reaches_the_zones(spark, sf001):
    counts = {r["zone_table"]: r["row_count"] for r in lake.sensor_lake_refresh(spark, sf001).collect()}
    customers = read_table(spark, sf001, "customer_landing")
    consenting = {r[0] for r in lake.consenting(customers).select("email").collect()}

    def zone(entity, level):
        return lake.zone_path(spark, sf001, entity, level)

    trusted_users = {r[0] for r in spark.read.json(zone("accelerometer", "trusted")).select("user").distinct().collect()}
    curated_users = {r[0] for r in spark.read.json(zone("machine_learning", "curated")).select("user")
                     .distinct().collect()}
    assert trusted_users <= consenting and curated_users <= consenting
    again = {r["zone_table"]: r["row_count"] for r in lake.sensor_lake_refresh(spark, sf001).collect()}
    assert again == counts
    assert counts["machine_learning_curated"] > 0


def test_research_table_has_no_personal_columns(spark, sf001):
    cols = lake.research_readings_without_pii(spark, sf001).columns
    assert not set(cols) & set(lake.PERSONAL_COLUMNS)


def test_warehouse_load_twice_adds_nothing(spark, sf001):
    first = {r["table_name"]: r["row_count"] for r in music.music_warehouse_load(spark, sf001).collect()}
    second = {r["table_name"]: r["row_count"] for r in music.music_warehouse_load(spark, sf001).collect()}
    assert first == second
    assert first["songplays"] == music.fact_songplays(spark, sf001).count()
    assert first["users"] == music.dim_users(spark, sf001).count()
    report = {r["table_name"]: r for r in spark.read.parquet(output_dir(spark, sf001, "warehouse", "load_report")).collect()}
    assert report["songplays"]["written_rows"] == 0 and report["users"]["written_rows"] == first["users"]
    assert report["artists"]["nulls"]["location"] == music.dim_artists(spark, sf001).filter("location is null").count()


def _small_tables(tmp_path, sf001, **replace):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("song_log", "song_catalog", "bike_trips"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        pdf = table.to_pandas()
        if name in replace:
            pdf = replace[name](pdf)
        pq.write_table(pa.Table.from_pandas(pdf, schema=table.schema, preserve_index=False),
                       folder / f"{name}.parquet")
    return str(folder)


def test_warehouse_load_fails_on_an_empty_table(spark, sf001, tmp_path):
    tables = _small_tables(tmp_path, sf001, song_catalog=lambda p: p.iloc[0:0])
    with pytest.raises(DataQualityError, match="songs_has_rows"):
        music.music_warehouse_load(spark, tables)


def test_trip_facts_fail_on_empty_export_and_write_no_facts(spark, sf001, tmp_path):
    tables = _small_tables(tmp_path, sf001, bike_trips=lambda p: p.iloc[0:0])
    with pytest.raises(DataQualityError, match="trips_has_rows"):
        trips.trip_duration_facts(spark, tables)
    assert not os.path.exists(output_dir(spark, tables, "trips", "trip_facts_by_bikeid").replace("file:", ""))


def test_quality_report_names_failed_checks(spark, sf001, tmp_path):
    tables = _small_tables(tmp_path, sf001, song_log=lambda p: p[p["page"] != "NextSong"])
    with pytest.raises(DataQualityError, match="songplays_has_rows"):
        music.warehouse_quality_checks(spark, tables)


def test_star_equals_normalised_report(spark, sf001):
    assert rental.revenue_star(spark, sf001).collect() == rental.revenue_3nf(spark, sf001).collect()


def test_cube_equals_grouping_sets_and_unions(spark, sf001):
    cube = _bag(rental.revenue_cube(spark, sf001))
    assert cube == _bag(rental.revenue_grouping_sets(spark, sf001))
    unions = rental.revenue_cube_by_unions(spark, sf001)
    as_text = [(None if m is None else str(m), c, r) for m, c, _, r in cube]
    assert sorted(as_text, key=repr) == _bag(unions)


def test_event_history_counts(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in events.event_history_load(spark, sf001).collect()}
    plays = events.consolidate_plays(read_table(spark, sf001, "landing_lines"))
    assert counts["plays"] == plays.count()
    assert counts["session_item"] == plays.select("sessionId", "itemInSession").distinct().count()
    known = plays.filter(F.col("userId").isNotNull())
    assert counts["user_session_playlist"] == known.select("userId", "sessionId", "itemInSession").distinct().count()
    assert counts["song_listeners"] == known.select("song", "userId").distinct().count()


def test_catalogue_check_fails_on_a_wrong_expectation(spark, sf001):
    with pytest.raises(DataQualityError, match="distinct_songs"):
        music.catalogue_size_check(spark, sf001, expected_songs=1, expected_users=None)
    report = {r["check"]: r["passed"] for r in music.catalogue_size_check(spark, sf001).collect()}
    assert report == {"distinct_songs": True, "distinct_users": True}


def test_approximate_counts_within_five_percent(spark, sf001):
    catalog = read_table(spark, sf001, "song_catalog")
    exact = catalog.agg(F.count_distinct("song_id"), F.count_distinct("artist_id")).first()
    approx = music.approx_catalog_size(spark, sf001).first()
    assert abs(approx["songs"] - exact[0]) <= 0.05 * exact[0]
    assert abs(approx["artists"] - exact[1]) <= 0.05 * exact[1]


def test_backfill_replaces_only_its_hours(spark, sf001):
    first = music.backfill_hour_range(spark, sf001, "2026-11-10 00:00", "2026-11-11 00:00").count()
    music.backfill_hour_range(spark, sf001, "2026-11-11 00:00", "2026-11-12 00:00")
    again = music.backfill_hour_range(spark, sf001, "2026-11-10 00:00", "2026-11-11 00:00").count()
    assert first == again and first > 0


@pytest.mark.parametrize("query", [events.plays_by_hour, music.dim_time, music.fact_songplays,
                                   rental.rental_dim_date, events.log_late_arrivals],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, query):
    utc = _bag(query(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _bag(query(spark, sf001)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sql_route_equals_dataframe_route(spark, sf001):
    from lakeworks.session import register_tables
    register_tables(spark, sf001, ["song_log"])
    by_sql = spark.sql("SELECT DISTINCT page FROM song_log EXCEPT SELECT DISTINCT page FROM song_log WHERE userId = ''")
    assert _bag(by_sql) == _bag(events.pages_never_visited_anonymously(spark, sf001))
    females = spark.sql("SELECT count(DISTINCT userId) FROM song_log WHERE gender = 'F' AND userId <> ''").first()[0]
    assert females == events.female_user_count(spark, sf001).first()[0]


def test_command_line_resolves_jobs(spark, sf001, capsys):
    from lakeworks.__main__ import main, resolve
    assert resolve("plans.rental.revenue_cube") is rental.revenue_cube
    main(["plans.events.female_user_count", sf001])
    assert capsys.readouterr().out.strip() == "1"


@pytest.mark.parametrize("query", ["ssb_one_dim", "ssb_two_dim", "ssb_drill", "ssb_same_dist"])
def test_tuned_and_plain_layouts_agree(spark, sf001, query):
    from lakeworks.plans import ssb
    fn = getattr(ssb, query)
    plain, tuned = fn(spark, sf001, layout="plain").collect(), fn(spark, sf001, layout="tuned").collect()
    if query in ("ssb_one_dim", "ssb_two_dim"):  # reports without a defined order compare as bags
        plain, tuned = sorted(plain, key=repr), sorted(tuned, key=repr)
    assert len(plain) == len(tuned)
    for a, b in zip(plain, tuned):
        assert a[:-1] == b[:-1] and (a[-1] == b[-1] or abs(a[-1] - b[-1]) <= 1e-9 * abs(a[-1]))
