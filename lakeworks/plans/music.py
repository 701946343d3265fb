"""The music warehouse: staged events and songs into a play fact and four dimensions.

Two versions are kept.  The current one left-joins every play to the
catalogue on title, artist and whole-second length and hashes a play id; the
earlier one keeps only plays matched on artist and title and numbers them.
Both load functions return the row count of each table they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import date_parts, epoch_ms_to_timestamp, play_id, try_cast
from lakeworks.operators.conform import TableRules, load_under_rules
from lakeworks.operators.joins import skew_safe_join
from lakeworks.operators.keys import latest_per_key, surrogate_key
from lakeworks.operators.quality import (expected_value_check, null_counts, raise_on_failure, run_sql_checks,
                                         table_checks)
from lakeworks.plans.common import count_rows, default_buckets, input_version, table_name
from lakeworks.plans.events import file_hour_number
from lakeworks.plans.staging import stage_log_json, stage_song_json
from lakeworks.session import materialize, output_dir, read_table
from lakeworks.sinks.files import (append_new_keys, committed, current_dir, overwrite_partitions, path_exists,
                                   replace_if_filled, upsert_by_key, write_keyed_table, write_parquet)

FACT_COLUMNS = ["play_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "song_log"), read_table(spark, tables_dir, "song_catalog")


def _plays(log: DataFrame) -> DataFrame:
    return log.filter(F.col("page") == "NextSong")


# --------------------------------------------------------------------------- current version

def songplays(log: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plays left-joined to catalogue songs on title, artist and whole-second length.

    The catalogue side is broadcast when its size is proven small; otherwise
    the join is salted, so the few very popular songs do not land in one task.
    ``keep`` names extra log columns carried through to the output.
    """
    plays = _plays(log).select(
        "sessionId", "ts", "userId", "level", "song", "artist", "location", "userAgent",
        F.floor("length").alias("len_s"), *keep)
    songs = catalog.select(F.col("title").alias("c_title"), F.col("artist_name").alias("c_artist"),
                           F.floor("duration").alias("c_len_s"), "song_id", "artist_id")
    joined = skew_safe_join(plays, songs, [("song", "c_title"), ("artist", "c_artist"),
                                           ("len_s", "c_len_s")], "left")
    start = epoch_ms_to_timestamp("ts")
    return joined.select(
        play_id("sessionId", start).alias("play_id"), start.alias("start_time"),
        try_cast("userId", "int").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), *keep)


def fact_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table of song plays enriched with catalogue song and artist ids where they match."""
    return songplays(*_inputs(spark, tables_dir))


_EPOCH_SECONDS = "make_timestamp((l.ts // 1000) * 1000000)"
FACT_SONGPLAYS_SQL = f"""
SELECT md5(CAST(l.sessionId AS VARCHAR) || strftime({_EPOCH_SECONDS}, '%Y-%m-%d %H:%M:%S')) AS play_id,
       {_EPOCH_SECONDS} AS start_time, TRY_CAST(l.userId AS INTEGER) AS user_id, l.level,
       c.song_id, c.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM song_log l
LEFT JOIN song_catalog c
  ON c.title = l.song AND c.artist_name = l.artist AND floor(c.duration) = floor(l.length)
WHERE l.page = 'NextSong'
"""


def users_from_plays(log: DataFrame) -> DataFrame:
    """Distinct user attributes seen in plays; a user who changed level has a row per level."""
    known = _plays(log).filter(F.col("userId") != "")
    return known.select(try_cast("userId", "int").alias("user_id"), F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level").distinct()


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension: one row per distinct attribute set seen in plays."""
    return users_from_plays(read_table(spark, tables_dir, "song_log"))


DIM_USERS_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM song_log WHERE page = 'NextSong' AND userId <> ''
"""


def songs_table(catalog: DataFrame) -> DataFrame:
    """Distinct song records; a song id recorded twice with different values keeps both."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension: distinct song records of the catalogue."""
    return songs_table(read_table(spark, tables_dir, "song_catalog"))


DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"


def artists_table(catalog: DataFrame) -> DataFrame:
    """Distinct artist records with location and coordinates."""
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude")).distinct()


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension: distinct artist records of the catalogue."""
    return artists_table(read_table(spark, tables_dir, "song_catalog"))


DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_catalog
"""


def time_rows(start_times: DataFrame, distinct: bool = True) -> DataFrame:
    """Start times broken into hour, day, ISO week, month, year and weekday (Sunday = 0)."""
    base = start_times.select("start_time")
    if distinct:
        base = base.distinct()
    parts = date_parts("start_time")
    return base.select("start_time", *[c.alias(n) for n, c in parts.items()])


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension: each distinct play start time with its calendar parts."""
    log = read_table(spark, tables_dir, "song_log")
    return time_rows(_plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time")))


_TIME_PARTS = """hour(t)::INTEGER AS hour, day(t)::INTEGER AS day, weekofyear(t)::INTEGER AS week,
       month(t)::INTEGER AS month, year(t)::INTEGER AS year, dayofweek(t)::INTEGER AS weekday"""
DIM_TIME_SQL = f"""
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM song_log WHERE page = 'NextSong')
SELECT t AS start_time, {_TIME_PARTS} FROM s
"""


def warehouse_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables of the current version, by table name."""
    fact = songplays(log, catalog)
    # The left join keeps every play, so the fact's start times are the plays' own:
    # the time dimension needs no second pass through the catalogue join.
    starts = _plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return {"songplays": fact, "users": users_from_plays(log), "songs": songs_table(catalog),
            "artists": artists_table(catalog), "time": time_rows(starts)}


def store_warehouse(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the warehouse tables under ``folder``: new play ids are appended, dimensions replaced."""
    written = {"songplays": append_new_keys(spark, tables["songplays"], f"{folder}/songplays", "play_id")}
    for name in ("users", "songs", "artists", "time"):
        write_parquet(tables[name], f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    return written


def music_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse end to end, check it, and report each table's row count.

    Dimensions are replaced each run.  Facts are appended, skipping play ids
    already in the table, so a repeated run on the same input adds nothing.
    Rows and NULLs are counted while the tables are written and kept in the
    ``load_report`` table.  Fails with
    :class:`~lakeworks.operators.quality.DataQualityError` when a table is
    empty; an empty dimension leaves its old rows in place.
    """
    tables, folder = warehouse_tables(*_inputs(spark, tables_dir)), output_dir(spark, tables_dir, "warehouse")
    appended = Observation()
    plays = append_new_keys(spark, tables.pop("songplays"), f"{folder}/songplays", "play_id", appended)
    # The size of the whole fact comes from its file footers.
    loads = [("songplays", plays.count(), appended.get)]
    for name, rows in tables.items():
        counts = replace_if_filled(rows, f"{folder}/{name}")
        loads.append((name, counts["rows"], counts))
    report = spark.createDataFrame([(name, size, c["rows"], c["nulls"]) for name, size, c in loads],
                                   "table_name string, row_count bigint, written_rows bigint, nulls map<string, bigint>")
    write_parquet(report.coalesce(1), f"{folder}/load_report")
    raise_on_failure(report.select(F.concat("table_name", F.lit("_has_rows")).alias("check"),
                                   (F.col("row_count") > 0).alias("passed")))
    return report.select("table_name", "row_count")


def warehouse_load_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the landed log and song files, load the warehouse from them, check it and report row counts.

    Both stagings record what did not load cleanly.  Fails with
    :class:`~lakeworks.operators.quality.DataQualityError` when the song
    dimension and the staged songs hold different numbers of song ids.
    """
    log, catalog = stage_log_json(spark, tables_dir), stage_song_json(spark, tables_dir)
    written = store_warehouse(spark, warehouse_tables(log, catalog), output_dir(spark, tables_dir, "file_warehouse"))
    song_ids = F.count_distinct("song_id")
    staged = catalog.agg(song_ids).first()[0]
    raise_on_failure(expected_value_check(spark, "songs_match_staging", written["songs"].agg(song_ids), staged))
    return materialize(count_rows("table_name", {"staging_events": log, "staging_songs": catalog, **written}))


# What the warehouse tables demand of their rows.
WAREHOUSE_RULES = {
    "songplays": TableRules(("play_id", "start_time", "user_id"), {"play_id": 32, "location": 500}, key="play_id"),
    "users": TableRules(("user_id",), key="user_id"),
    "songs": TableRules(("song_id",), {"title": 500}, key="song_id"),
    "artists": TableRules(("artist_id",), {"name": 500, "location": 500}),
    "time": TableRules(("start_time",), key="start_time"),
}


def constrained_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse tables under their rules; report source, loaded, unfit and repeated rows of each.

    Every row that is not loaded is kept beside its table with the reason.
    """
    report = None
    for name, rows in warehouse_tables(*_inputs(spark, tables_dir)).items():
        loaded = load_under_rules(rows, WAREHOUSE_RULES[name], output_dir(spark, tables_dir, "ruled_warehouse", name))
        counts = loaded.agg(F.count(F.lit(1)).alias("source_rows"),
                            *[F.count_if(F.col("outcome") == o).alias(f"{o}_rows") for o in ("loaded", "unfit", "repeated")])
        part = counts.select(F.lit(name).alias("table_name"), "*")
        report = part if report is None else report.unionByName(part)
    return report


def catalogue_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played songs that the catalogue does not match, with plays, listeners and the reason.

    Plays are first reduced to one row per artist, song and whole-second
    length, so a popular song joins the catalogue once.
    """
    log, catalog = _inputs(spark, tables_dir)
    plays = _plays(log).select("artist", "song", F.floor("length").alias("len_s"), F.nullif("userId", F.lit("")).alias("listener"))
    kinds = plays.groupBy("artist", "song", "len_s").agg(F.count(F.lit(1)).alias("plays"))
    named = catalog.select(F.col("artist_name").alias("c_artist"), F.col("title").alias("c_song"), F.floor("duration").alias("c_len"))
    same = [F.col("artist") == F.col("c_artist"), F.col("song") == F.col("c_song")]
    unmatched = materialize(kinds.join(named, [*same, F.col("len_s") == F.col("c_len")], "left_anti"))
    key = [F.col(c).eqNullSafe(F.col(f"u_{c}")) for c in ("artist", "song", "len_s")]
    listeners = (plays.distinct().join(unmatched.select(*[F.col(c).alias(f"u_{c}") for c in ("artist", "song", "len_s")]), key, "left_semi")
                 .groupBy("artist", "song").agg(F.count_distinct("listener").alias("listeners")))
    gaps = unmatched.groupBy("artist", "song").agg(F.sum("plays").alias("plays"))

    titles = named.select("c_artist", "c_song").distinct()
    plain = [F.lower(F.trim(c)) for c in ("c_artist", "c_song")]
    spelt = titles.select(plain[0].alias("s_artist"), plain[1].alias("s_song")).distinct()
    judged = (gaps.join(titles, same, "left")
              .join(spelt, [F.lower(F.trim("artist")) == F.col("s_artist"), F.lower(F.trim("song")) == F.col("s_song")], "left")
              .withColumn("reason", F.when(F.col("artist").isNull() | F.col("song").isNull(), "unnamed")
                          .when(F.col("c_song").isNotNull(), "length").when(F.col("s_song").isNotNull(), "spelling").otherwise("missing")))
    counted = listeners.select(F.col("artist").alias("l_artist"), F.col("song").alias("l_song"), "listeners")
    return judged.join(counted, [F.col("artist").eqNullSafe(F.col("l_artist")), F.col("song").eqNullSafe(F.col("l_song"))]) \
        .select("artist", "song", "plays", "listeners", "reason")


CATALOGUE_GAPS_SQL = """
WITH u AS (SELECT artist, song, userId FROM song_log l WHERE page = 'NextSong' AND NOT EXISTS (
             SELECT 1 FROM song_catalog c WHERE c.title = l.song AND c.artist_name = l.artist AND floor(c.duration) = floor(l.length)))
SELECT artist, song, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'unnamed'
            WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = u.artist AND c.title = u.song) THEN 'length'
            WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE lower(trim(c.artist_name)) = lower(trim(u.artist))
                         AND lower(trim(c.title)) = lower(trim(u.song))) THEN 'spelling' ELSE 'missing' END AS reason
FROM u GROUP BY artist, song
"""


# --------------------------------------------------------------------------- quality and layout

def songplay_id_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play ids of the fact table that occur more than once, with their counts."""
    fact = fact_songplays(spark, tables_dir)
    return (fact.groupBy("play_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


SONGPLAY_ID_REPEATS_SQL = f"""
SELECT play_id, count(*) AS occurrences FROM ({FACT_SONGPLAYS_SQL}) GROUP BY 1 HAVING count(*) > 1
"""


def songplays_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of NULLs in each column of the play fact table."""
    return null_counts(fact_songplays(spark, tables_dir), FACT_COLUMNS)


SONGPLAYS_NULL_COUNTS_SQL = f"""
WITH f AS ({FACT_SONGPLAYS_SQL})
SELECT * FROM (
  SELECT 'play_id' AS column_name, count(*) FILTER (WHERE play_id IS NULL) AS nulls FROM f UNION ALL
  SELECT 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM f UNION ALL
  SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM f UNION ALL
  SELECT 'level', count(*) FILTER (WHERE level IS NULL) FROM f UNION ALL
  SELECT 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM f UNION ALL
  SELECT 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM f UNION ALL
  SELECT 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM f UNION ALL
  SELECT 'location', count(*) FILTER (WHERE location IS NULL) FROM f UNION ALL
  SELECT 'user_agent', count(*) FILTER (WHERE user_agent IS NULL) FROM f)
"""


def songplays_distributed_copy(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the fact table bucketed by session and sorted by time; return it read back."""
    fact = fact_songplays(spark, tables_dir)
    return write_keyed_table(spark, fact, table_name(tables_dir, "songplays_by_session"),
                             output_dir(spark, tables_dir, "warehouse", "songplays_by_session"),
                             ["session_id"], ["start_time"], buckets or default_buckets(spark))


SONGPLAYS_DISTRIBUTED_COPY_SQL = FACT_SONGPLAYS_SQL

# Required keys of the warehouse tables, checked for NULLs.
REQUIRED_KEYS = {"songplays": ["play_id", "start_time"], "users": ["user_id"], "songs": ["song_id"],
                 "artists": ["artist_id"], "time": ["start_time"]}


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-empty and not-NULL checks of the warehouse tables, one aggregate pass per table."""
    report = None
    for name, df in tables.items():
        part = table_checks(df, name, REQUIRED_KEYS.get(name, []))
        report = part if report is None else report.unionByName(part)
    return report


def warehouse_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report over the five warehouse tables; fails naming the failed checks, if any."""
    log, catalog = _inputs(spark, tables_dir)
    path = output_dir(spark, tables_dir, "warehouse", "quality_report")
    write_parquet(quality_report(warehouse_tables(log, catalog)), path)
    report = spark.read.parquet(path)
    raise_on_failure(report)
    return report


# Checks of the warehouse: a query and the value it must give.
WAREHOUSE_SQL_CHECKS = [
    ("SELECT COUNT(*) > 0 FROM songplays", True),
    ("SELECT COUNT(*) FROM songplays WHERE play_id IS NULL", 0),
    ("SELECT (SELECT COUNT(DISTINCT song_id) FROM songs) - (SELECT COUNT(DISTINCT song_id) FROM staging_songs)", 0),
]


def sql_quality_checks(spark: SparkSession, tables_dir: str, checks: list[tuple] | None = None) -> DataFrame:
    """Run a list of SQL checks with expected values against the warehouse tables and report every check.

    Queries see ``songplays``, ``users``, ``songs``, ``artists``, ``time``,
    ``staging_events`` and ``staging_songs``, as views of a session of their
    own.  After the report is stored, the run fails naming every failed check.
    """
    session = spark.newSession()
    log, catalog = _inputs(session, tables_dir)
    views = {**warehouse_tables(log, catalog), "staging_events": log, "staging_songs": catalog}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    rows = run_sql_checks(session, WAREHOUSE_SQL_CHECKS if checks is None else checks)
    report = spark.createDataFrame(rows, "position int, check_sql string, expected string, observed string, passed boolean")
    path = output_dir(spark, tables_dir, "warehouse", "sql_checks")
    write_parquet(report, path)
    raise_on_failure(report.withColumnRenamed("check_sql", "check"))
    return spark.read.parquet(path)


def catalogue_size_check(spark: SparkSession, tables_dir: str, expected_songs: int | None = None,
                         expected_users: int | None = None) -> DataFrame:
    """Exact distinct-song and distinct-user counts compared with expected values.

    Expected values that are not given come from the stored warehouse tables,
    loaded first if absent: the songs of the warehouse, and the users of the
    earlier warehouse, which also lists users without plays.  So the check
    fails when the input has gained songs or users since the load.
    """
    log, catalog = _inputs(spark, tables_dir)
    if expected_songs is None:
        path = output_dir(spark, tables_dir, "warehouse", "songs")
        filled = path_exists(spark, current_dir(path)) or replace_if_filled(songs_table(catalog), path)["rows"]
        expected_songs = spark.read.parquet(current_dir(path)).agg(F.count_distinct("song_id")).first()[0] if filled else 0
    if expected_users is None:
        path = output_dir(spark, tables_dir, "warehouse_earlier", "users")
        if not committed(spark, path):
            write_parquet(all_event_users(log), path)
        expected_users = spark.read.parquet(path).agg(F.count_distinct("user_id")).first()[0]
    songs_seen = catalog.agg(F.count_distinct("song_id").alias("observed"))
    users_seen = log.filter(F.col("userId") != "").agg(F.count_distinct("userId").alias("observed"))
    report = None
    for name, seen, expected in (("distinct_songs", songs_seen, expected_songs),
                                 ("distinct_users", users_seen, expected_users)):
        row = seen.select(F.lit(name).alias("check"), F.col("observed").cast("bigint").alias("observed"),
                          F.lit(expected).cast("bigint").alias("expected"))
        report = row if report is None else report.unionByName(row)
    report = report.withColumn("passed", F.col("observed") == F.col("expected"))
    path = output_dir(spark, tables_dir, "warehouse", "catalogue_size_check")
    write_parquet(report, path)
    report = spark.read.parquet(path)
    raise_on_failure(report)
    return report


def approx_catalog_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct songs and artists of the catalogue (HyperLogLog++, ~1% error)."""
    catalog = read_table(spark, tables_dir, "song_catalog")
    return catalog.agg(F.approx_count_distinct("song_id", rsd).cast("bigint").alias("songs"),
                       F.approx_count_distinct("artist_id", rsd).cast("bigint").alias("artists"))


# --------------------------------------------------------------------------- upserts and backfills

def latest_user_rows(log: DataFrame) -> DataFrame:
    """Per user, the attributes of the last play by (ts, sessionId, itemInSession)."""
    known = _plays(log).filter(F.col("userId") != "").select(
        try_cast("userId", "int").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")
    return latest_per_key(known, ["user_id"], ["ts", "session_id", "item_in_session"],
                          ["first_name", "last_name", "gender", "level"])


def user_latest_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the user table by user id: the latest play of each user decides the stored row.

    The stored table keeps the ordering columns so that later batches, in
    any number, merge correctly; the result shows the user columns.
    """
    updates = latest_user_rows(read_table(spark, tables_dir, "song_log"))
    table = upsert_by_key(spark, output_dir(spark, tables_dir, "warehouse", "users_by_id"), updates,
                          ["user_id"], ["ts", "session_id", "item_in_session"])
    return table.select("user_id", "first_name", "last_name", "gender", "level")


USER_LATEST_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                            ORDER BY ts DESC, sessionId DESC, itemInSession DESC, firstName DESC NULLS LAST,
                                     lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM song_log WHERE page = 'NextSong' AND userId <> '')
WHERE rn = 1
"""


def _hour_number(stamp: str) -> int:
    """Hours since the epoch of a ``'YYYY-MM-DD HH:MM'`` UTC time."""
    t = dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) // 3600


def hours_between(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose ``file_hour`` lies in ``[start, end)``."""
    return rows.filter((F.col("file_hour") >= _hour_number(start)) & (F.col("file_hour") < _hour_number(end)))


def log_by_file_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log stored in one folder per file hour (column ``file_hour``), as hourly landing leaves it.

    Stored once per state of the log.  A filter on ``file_hour`` reads only the folders of those hours.
    """
    path = output_dir(spark, tables_dir, "log_by_file_hour", input_version(spark, tables_dir, ["song_log"]))
    log = read_table(spark, tables_dir, "song_log").withColumn("file_hour", file_hour_number())
    if not committed(spark, path):
        write_parquet(log.hint("rebalance", "file_hour"), path, partition_by=["file_hour"])
    return spark.read.schema(log.schema).parquet(path)


def load_hours(log: DataFrame, catalog: DataFrame, path: str, start: str, end: str) -> DataFrame:
    """Write the plays of the files of hours ``[start, end)`` over those of earlier loads; return them.

    ``log`` is stored by ``file_hour`` and so is the load: both read and
    replace exactly the hours in range.  An hour that no longer has plays
    becomes empty.
    """
    spark = log.sparkSession
    chosen = hours_between(log, start, end)
    plays = songplays(chosen, catalog, keep=("file_hour",))

    def loaded() -> DataFrame:
        return hours_between(spark.read.schema(plays.schema).parquet(path), start, end)

    def hours(rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select("file_hour").distinct().collect()}

    before = hours(loaded()) if path_exists(spark, path) else set()
    overwrite_partitions(plays, path, ["file_hour"])
    nothing = spark.createDataFrame([], plays.drop("file_hour").schema)
    for hour in sorted(before - hours(_plays(chosen))):
        write_parquet(nothing, f"{path}/file_hour={hour}")
    return loaded().select(*FACT_COLUMNS)


def backfill_hour_range(spark: SparkSession, tables_dir: str, start: str = "2026-11-10 00:00",
                        end: str = "2026-11-13 00:00") -> DataFrame:
    """Load the plays of the log files of hours ``[start, end)`` (UTC), replacing earlier loads.

    Files are chosen by the hour in their name, not by event time.
    """
    return load_hours(log_by_file_hour(spark, tables_dir), read_table(spark, tables_dir, "song_catalog"),
                      output_dir(spark, tables_dir, "warehouse", "songplays_by_file_hour"), start, end)


BACKFILL_HOUR_RANGE_SQL = FACT_SONGPLAYS_SQL.replace(
    "WHERE l.page = 'NextSong'",
    "WHERE l.page = 'NextSong' AND regexp_extract(l.source_file, '(\\d{4}-\\d{2}-\\d{2}-\\d{2})-events', 1)"
    " >= '2026-11-10-00' AND regexp_extract(l.source_file, '(\\d{4}-\\d{2}-\\d{2}-\\d{2})-events', 1)"
    " < '2026-11-13-00'")


# --------------------------------------------------------------------------- earlier version

def matched_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to catalogue songs on artist and title only, each with a unique integer key."""
    plays = _plays(log).select("sessionId", "ts", "userId", "level", "song", "artist", "location", "userAgent")
    songs = catalog.select(F.col("title").alias("c_title"), F.col("artist_name").alias("c_artist"),
                           "song_id", "artist_id")
    joined = skew_safe_join(plays, songs, [("artist", "c_artist"), ("song", "c_title")], "inner")
    rows = joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"), try_cast("userId", "int").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))
    return surrogate_key(rows, "songplay_id")


def fact_songplays_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier fact: plays whose artist and title match a catalogue song, numbered uniquely."""
    return matched_songplays(*_inputs(spark, tables_dir))


def all_event_users(log: DataFrame) -> DataFrame:
    """User columns of every event, anonymous ones included, repeats kept."""
    return log.select(try_cast("userId", "int").alias("user_id"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level")


def dim_users_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier user table: user columns of every logged event."""
    return all_event_users(read_table(spark, tables_dir, "song_log"))


DIM_USERS_ALL_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM song_log
"""


def played_catalogue_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue rows whose artist and title some event played.

    The log is first reduced to its distinct (artist, song) pairs, with a
    map-side partial step, so a hot song costs one row per task.
    """
    pairs = (log.filter(F.col("artist").isNotNull() & F.col("song").isNotNull())
             .select(F.col("artist").alias("p_artist"), F.col("song").alias("p_song")).distinct())
    return catalog.join(pairs, (catalog["artist_name"] == pairs["p_artist"])
                        & (catalog["title"] == pairs["p_song"]), "left_semi")


def dim_songs_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue songs that at least one logged event played."""
    return songs_table(played_catalogue_rows(*_inputs(spark, tables_dir)))


_PLAYED = """(SELECT * FROM song_catalog c WHERE EXISTS (
  SELECT 1 FROM song_log l WHERE l.artist = c.artist_name AND l.song = c.title))"""
DIM_SONGS_PLAYED_SQL = f"SELECT DISTINCT song_id, title, artist_id, year, duration FROM {_PLAYED}"


def dim_artists_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists of played catalogue songs, with the catalogue's location and coordinates."""
    return artists_table(played_catalogue_rows(*_inputs(spark, tables_dir)))


DIM_ARTISTS_PLAYED_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM {_PLAYED}
"""


def dim_time_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier time table: date parts of every event's time, repeats kept."""
    log = read_table(spark, tables_dir, "song_log")
    return time_rows(log.select(epoch_ms_to_timestamp("ts").alias("start_time")), distinct=False)


DIM_TIME_ALL_SQL = f"""
WITH s AS (SELECT make_timestamp((ts // 1000) * 1000000) AS t FROM song_log)
SELECT t AS start_time, {_TIME_PARTS} FROM s
"""


def music_warehouse_earlier_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the five earlier tables empty, then load them one after another.

    Each load is its own Spark job and finishes before the next starts; an
    error stops the run at the failed table.
    """
    log, catalog = _inputs(spark, tables_dir)
    played = played_catalogue_rows(log, catalog)
    loads = [("songplays", matched_songplays(log, catalog)), ("users", all_event_users(log)),
             ("songs", songs_table(played)), ("artists", artists_table(played)),
             ("time", time_rows(log.select(epoch_ms_to_timestamp("ts").alias("start_time")),
                                distinct=False))]
    paths = {name: output_dir(spark, tables_dir, "warehouse_earlier", name) for name, _ in loads}
    for name, df in loads:
        write_parquet(spark.createDataFrame([], df.schema), paths[name])
    for name, df in loads:
        write_parquet(df, paths[name], mode="append")
    return count_rows("table_name", {name: spark.read.parquet(paths[name]) for name, _ in loads})
