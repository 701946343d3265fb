"""Event-log analysis and the event-history job.

The app's event log (``song_log``) holds one row per page event.  Plays are
rows with page ``NextSong``; ``userId`` is the empty string for logged-out
and guest users.  The jobs below profile the log, answer the product
questions asked of it, and build query tables keyed for three lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import (decimal_number, epoch_ms_to_date, epoch_ms_to_hour_of_day, epoch_ms_to_timestamp,
                                 event_flag, is_digits, try_cast, whole_number)
from lakeworks.operators.keys import dedupe_by_key, key_lookup, latest_per_key
from lakeworks.operators.ranking import rows_with_max
from lakeworks.operators.windows import count_at_or_after, count_up_to, previous_value
from lakeworks.plans.common import count_rows, default_buckets, input_version, table_name
from lakeworks.session import output_dir, read_table
from lakeworks.sinks.files import write_keyed_table, write_parquet, write_quoted_csv
from lakeworks.sources.text import csv_field_count, csv_fields, files_under, strip_line_end

PLAY_PAGE = "NextSong"
DOWNGRADE_PAGE = "Submit Downgrade"
HOME_PAGE = "Home"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_log")


def _plays(log: DataFrame) -> DataFrame:
    return log.filter(F.col("page") == PLAY_PAGE)


# --------------------------------------------------------------------------- profiles

def count_plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day; every row counts, repeats included."""
    return (_plays(log).groupBy(epoch_ms_to_hour_of_day("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of song plays in each hour of the day (UTC)."""
    return count_plays_by_hour(_log(spark, tables_dir))


PLAYS_BY_HOUR_SQL = """
SELECT CAST((ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS plays
FROM song_log WHERE page = 'NextSong' GROUP BY 1
"""


def most_played_artists(log: DataFrame) -> DataFrame:
    """Artists whose count of rows with a song equals the maximum (ties give several rows)."""
    counts = (log.filter(F.col("artist").isNotNull())
              .groupBy("artist").agg(F.count("song").alias("plays")))
    return rows_with_max(counts, "plays")


def top_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artist (or tied artists) with the most plays in the log."""
    return most_played_artists(_log(spark, tables_dir))


TOP_ARTIST_SQL = """
WITH a AS (SELECT artist, count(song) AS plays FROM song_log WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM a WHERE plays = (SELECT max(plays) FROM a)
"""


def length_profile(log: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of ``length`` in one typed pass."""
    return log.agg(F.count("length").alias("count"), F.avg("length").alias("mean"),
                   F.stddev_samp("length").alias("stddev"), F.min("length").alias("min"),
                   F.max("length").alias("max"))


def song_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of play length over the whole log."""
    return length_profile(_log(spark, tables_dir))


SONG_LENGTH_PROFILE_SQL = """
SELECT count(length) AS count, avg(length) AS mean, stddev_samp(length) AS stddev,
       min(length) AS min, max(length) AS max FROM song_log
"""


def female_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct known users whose events say gender F."""
    log = _log(spark, tables_dir)
    return (log.filter((F.col("gender") == "F") & (F.col("userId") != ""))
            .agg(F.count_distinct("userId").alias("female_users")))


FEMALE_USER_COUNT_SQL = """
SELECT count(DISTINCT userId) AS female_users FROM song_log WHERE gender = 'F' AND userId <> ''
"""


def title_counts(log: DataFrame) -> DataFrame:
    """Plays per lower-cased whole title (a line count, not a word count)."""
    return (log.filter(F.col("song").isNotNull())
            .groupBy(F.lower("song").alias("title")).agg(F.count(F.lit(1)).alias("plays")))


def song_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each song title is played, ignoring case but keeping titles whole."""
    return title_counts(_log(spark, tables_dir))


SONG_TITLE_COUNTS_SQL = """
SELECT lower(song) AS title, count(*) AS plays FROM song_log WHERE song IS NOT NULL GROUP BY 1
"""


def anonymous_session_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (auth, page) of logged-out and guest users."""
    log = _log(spark, tables_dir)
    return (log.filter(F.col("userId") == "").groupBy("auth", "page")
            .agg(F.count(F.lit(1)).alias("events")))


ANONYMOUS_SESSION_PAGES_SQL = """
SELECT auth, page, count(*) AS events FROM song_log WHERE userId = '' GROUP BY 1, 2
"""


def pages_never_visited_anonymously(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that occur in the log but never in an anonymous event.

    One grouped pass (``bool_or`` per page) instead of a set difference of
    two distinct scans, so the log is read and shuffled once.
    """
    log = _log(spark, tables_dir)
    return (log.groupBy("page").agg(F.bool_or(F.col("userId") == "").alias("anon"))
            .filter(~F.col("anon")).select("page"))


PAGES_NEVER_VISITED_ANONYMOUSLY_SQL = """
SELECT DISTINCT page FROM song_log EXCEPT SELECT DISTINCT page FROM song_log WHERE userId = ''
"""


def approx_daily_listeners(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listening users per UTC day (HyperLogLog++, ~1% error)."""
    log = _log(spark, tables_dir)
    return (_plays(log).filter(F.col("userId") != "")
            .groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("userId", rsd).cast("bigint").alias("listeners")))


APPROX_DAILY_LISTENERS_SQL = """
SELECT CAST(to_timestamp(ts / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT userId) AS listeners
FROM song_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1
"""


def file_hour_number(source_file: str = "source_file"):
    """Hours since the epoch of the hour named in a log file's name (``...YYYY-MM-DD-HH-events...``)."""
    stamp = F.regexp_extract(F.col(source_file), r"(\d{4}-\d{2}-\d{2})-(\d{2})-events", 1)
    hour = F.regexp_extract(F.col(source_file), r"(\d{4}-\d{2}-\d{2})-(\d{2})-events", 2)
    return (F.unix_date(F.to_date(stamp)).cast("bigint") * 24 + hour.cast("bigint")).cast("bigint")


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per landed file: rows, rows whose event hour precedes the file hour, and the largest lag in hours."""
    file_hours = file_hour_number()
    event_hours = F.floor(F.col("ts") / F.lit(3_600_000))
    lag = (file_hours - event_hours).cast("bigint")
    return (log.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > 0).alias("late_rows"),
                 F.greatest(F.max(lag), F.lit(0)).cast("bigint").alias("max_late_hours")))


def log_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed log file, how many events arrived late and by how many hours at most."""
    return late_arrivals(_log(spark, tables_dir))


LOG_LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT source_file,
         epoch(strptime(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2}-\\d{2})-events', 1), '%Y-%m-%d-%H'))::BIGINT // 3600
           - (ts // 3600000) AS lag
  FROM song_log)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       greatest(max(lag), 0)::BIGINT AS max_late_hours
FROM r GROUP BY 1
"""


# --------------------------------------------------------------------------- per-user windows

def downgrade_phases(log: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per known-user event: how many of the user's downgrades happen at or after its time.

    The busiest user is split over time buckets (see
    :mod:`lakeworks.operators.windows`), so no task holds a whole user.
    """
    known = log.filter(F.col("userId") != "").select("userId", "ts", "sessionId", "itemInSession", "page")
    return count_at_or_after(known, ["userId"], "ts", event_flag("page", DOWNGRADE_PAGE), "phase",
                             bucket_ms=bucket_ms)


def downgrade_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every event of a known user, the number of downgrades the user makes at or after it."""
    return downgrade_phases(_log(spark, tables_dir))


DOWNGRADE_PHASE_SQL = """
SELECT userId, ts, sessionId, itemInSession, page,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
         OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS phase
FROM song_log WHERE userId <> ''
"""


def plays_per_home_segment(log: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Plays of each (user, segment), where a visit to the home page starts a new segment."""
    known = log.filter(F.col("userId") != "").select("userId", "ts", "sessionId", "itemInSession", "page")
    marked = count_up_to(known, ["userId"], "ts", ["sessionId", "itemInSession", "page"],
                         event_flag("page", HOME_PAGE), "segment", bucket_ms=bucket_ms)
    return (marked.groupBy("userId", "segment")
            .agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays")))


def plays_between_home_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average songs a user plays between two home-page visits, over segments with a play."""
    segments = plays_per_home_segment(_log(spark, tables_dir)).filter(F.col("plays") >= 1)
    mean = F.avg(F.col("plays").cast("double"))
    return segments.agg(mean.alias("avg_plays"),
                        F.round(mean, 0).cast("bigint").alias("avg_plays_rounded"))


PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (
  SELECT userId, page,
         sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM song_log WHERE userId <> ''),
c AS (SELECT userId, seg, count(*) FILTER (WHERE page = 'NextSong') AS n FROM r GROUP BY 1, 2)
SELECT avg(n)::DOUBLE AS avg_plays, round(avg(n))::BIGINT AS avg_plays_rounded FROM c WHERE n >= 1
"""


# --------------------------------------------------------------------------- query tables

def session_items(log: DataFrame) -> DataFrame:
    """One row per (sessionId, itemInSession) of plays with artist, song and length."""
    plays = log.filter(F.col("artist").isNotNull()).select("sessionId", "itemInSession", "artist", "song", "length")
    # Rows sharing a key are copies; picking by value keeps reruns identical even if they were not.
    return dedupe_by_key(plays, ["sessionId", "itemInSession"], ["artist", "song", "length"])


def session_item_lookup(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Query table keyed by session and item: stored bucketed by session, sorted by item.

    The table's ``input_version`` property names the state of the log it was built from.
    """
    version = input_version(spark, tables_dir, ["song_log"])
    table = session_items(_log(spark, tables_dir))
    name = table_name(tables_dir, "session_item")
    stored = write_keyed_table(spark, table, name, output_dir(spark, tables_dir, "events", "session_item"),
                               ["sessionId"], ["sessionId", "itemInSession"],
                               buckets or default_buckets(spark))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('input_version' = '{version}')")
    return stored


SESSION_ITEM_LOOKUP_SQL = """
SELECT DISTINCT sessionId, itemInSession, artist, song, length FROM song_log WHERE artist IS NOT NULL
"""


def session_plays_lookup(spark: SparkSession, tables_dir: str, sessions: Sequence[int] = (182, 338)) -> DataFrame:
    """Plays of the given sessions in play order, answered from the stored session query table.

    The table is built first when there is none for the log as it is now.
    Sessions without plays give no rows.
    """
    name = table_name(tables_dir, "session_item")
    built_from = None
    if spark.catalog.tableExists(name):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        built_from = properties.get("input_version")
    if built_from != input_version(spark, tables_dir, ["song_log"]):
        session_item_lookup(spark, tables_dir)
    return key_lookup(spark.table(name), {"sessionId": list(sessions)}, ["sessionId", "itemInSession"])


SESSION_PLAYS_LOOKUP_SQL = f"""
SELECT * FROM ({SESSION_ITEM_LOOKUP_SQL}) WHERE sessionId IN (182, 338) ORDER BY sessionId, itemInSession
"""


def session_playlists(log: DataFrame) -> DataFrame:
    """One row per (userId, sessionId, itemInSession) of plays by users with a numeric id."""
    plays = log.filter(F.col("artist").isNotNull() & is_digits("userId"))
    rows = plays.select(F.col("userId").cast("bigint").alias("userId"), "sessionId", "itemInSession",
                        "artist", "song", "firstName", "lastName")
    return dedupe_by_key(rows, ["userId", "sessionId", "itemInSession"], ["artist", "song", "firstName", "lastName"])


def user_session_playlist(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Query table keyed by (user, session), ordered by item within the session."""
    table = session_playlists(_log(spark, tables_dir))
    name = table_name(tables_dir, "user_session_playlist")
    return write_keyed_table(spark, table, name,
                             output_dir(spark, tables_dir, "events", "user_session_playlist"),
                             ["userId", "sessionId"], ["userId", "sessionId", "itemInSession"],
                             buckets or default_buckets(spark))


USER_SESSION_PLAYLIST_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS userId, sessionId, itemInSession, artist, song, firstName, lastName
FROM song_log WHERE artist IS NOT NULL AND regexp_full_match(userId, '[0-9]+')
"""


def listeners_by_song(log: DataFrame) -> DataFrame:
    """One row per (song, user) with the user's name from their latest row.

    "Latest" is the largest ``(ts, sessionId, itemInSession)``; a per-key
    ``max(struct)`` aggregate with map-side combining does it, so hot songs
    and hot users are reduced inside each task first.
    """
    plays = (log.filter(F.col("artist").isNotNull() & is_digits("userId"))
             .select("song", F.col("userId").cast("bigint").alias("userId"), "ts", "sessionId",
                     "itemInSession", "firstName", "lastName"))
    names = latest_per_key(plays, ["userId"], ["ts", "sessionId", "itemInSession"],
                           ["firstName", "lastName"])
    pairs = plays.select("song", "userId").distinct()
    return pairs.join(names.select("userId", "firstName", "lastName"), "userId").select(
        "song", "userId", "firstName", "lastName")


def song_listeners(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Query table keyed by song title listing its listeners, bucketed by song, sorted by user."""
    table = listeners_by_song(_log(spark, tables_dir))
    name = table_name(tables_dir, "song_listeners")
    return write_keyed_table(spark, table, name, output_dir(spark, tables_dir, "events", "song_listeners"),
                             ["song"], ["song", "userId"], buckets or default_buckets(spark))


SONG_LISTENERS_SQL = """
WITH p AS (SELECT song, CAST(userId AS BIGINT) AS userId, ts, sessionId, itemInSession, firstName, lastName
           FROM song_log WHERE artist IS NOT NULL AND regexp_full_match(userId, '[0-9]+')),
n AS (SELECT userId, firstName, lastName FROM (
        SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                     firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn FROM p)
      WHERE rn = 1)
SELECT DISTINCT p.song, p.userId, n.firstName, n.lastName FROM p JOIN n USING (userId)
"""


# --------------------------------------------------------------------------- daily CSV exports

EVENT_CSV_PREFIX = "event_data/"
# Header of the daily event CSV exports, in file order (17 fields).
EVENT_CSV_HEADER = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                    "level", "location", "method", "page", "registration", "sessionId", "song",
                    "status", "ts", "userId"]
# Columns kept in the consolidated play file, in header order.
PLAY_FILE_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                     "location", "sessionId", "song", "userId"]


def event_csv_rows(lines: DataFrame) -> DataFrame:
    """Data lines of the daily event CSV files parsed into string fields (header lines skipped)."""
    data = files_under(lines, EVENT_CSV_PREFIX).filter(F.col("line_no") > 1)
    text = strip_line_end("text")
    return data.select("path", "line_no", text.alias("text"),
                       csv_fields(text, EVENT_CSV_HEADER).alias("f"))


def consolidate_plays(lines: DataFrame) -> DataFrame:
    """Rows naming an artist, typed, with the file position kept as ``path, line_no``."""
    rows = event_csv_rows(lines).filter(F.col("f.artist").isNotNull())
    f = F.col("f")
    return rows.select(
        "path", "line_no",
        f["artist"].alias("artist"), f["firstName"].alias("firstName"), f["gender"].alias("gender"),
        try_cast(f["itemInSession"], "int").alias("itemInSession"), f["lastName"].alias("lastName"),
        try_cast(f["length"], "float").alias("length"), f["level"].alias("level"),
        f["location"].alias("location"), try_cast(f["sessionId"], "int").alias("sessionId"),
        f["song"].alias("song"), try_cast(f["userId"], "int").alias("userId"))


def consolidate_event_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every daily event CSV, keep rows naming an artist, write one quoted CSV play file."""
    lines = read_table(spark, tables_dir, "landing_lines")
    plays = consolidate_plays(lines).select(*PLAY_FILE_COLUMNS)
    write_quoted_csv(plays, output_dir(spark, tables_dir, "events", "event_datafile_new"))
    return plays


def csv_type_check(lines: DataFrame) -> DataFrame:
    """Per target column, non-empty values that do not fit the target type, plus a field-count row.

    Integers must be plain digit strings in range; 64-bit times may be
    written with a zero fraction or an exponent when they denote a whole
    number.  One aggregate pass computes every count.
    """
    rows = event_csv_rows(lines)
    checks = _csv_misfits(rows)
    counts = rows.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("bad_values"))
                      for n in checks])
    return counts.select(F.inline(pairs))


def _csv_misfits(rows: DataFrame) -> dict[str, F.Column]:
    """Per target column, a condition that is true when the line's value does not fit its type."""
    f = F.col("f")

    def int_misfit(name: str) -> F.Column:
        v = f[name]
        ok = v.rlike(r"^\s*[+-]?[0-9]+\s*$") & try_cast(v, "int").isNotNull()
        return v.isNotNull() & ~ok

    def whole_misfit(name: str) -> F.Column:
        v = f[name]
        return v.isNotNull() & whole_number(v, "bigint").isNull()

    return {
        "itemInSession": int_misfit("itemInSession"), "sessionId": int_misfit("sessionId"),
        "status": int_misfit("status"), "userId": int_misfit("userId"),
        "registration": whole_misfit("registration"), "ts": whole_misfit("ts"),
        "length": f["length"].isNotNull() & decimal_number(f["length"]).isNull(),
        "_fields": csv_field_count(F.col("text")) != len(EVENT_CSV_HEADER),
    }


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Data lines of the daily CSV exports that do not load cleanly: ``path, line_no, text, reason``.

    Judged line by line (a narrow map, no shuffle); the reason names every
    misfit column, or the wrong field count.
    """
    rows = event_csv_rows(lines)
    reasons = [F.when(cond, F.lit("wrong number of fields" if name == "_fields" else f"value of {name} does not fit"))
               for name, cond in _csv_misfits(rows).items()]
    found = F.filter(F.array(*reasons), lambda x: x.isNotNull())
    return (rows.select("path", "line_no", "text", found.alias("reasons")).filter(F.size("reasons") > 0)
            .select("path", "line_no", "text", F.concat_ws("; ", "reasons").alias("reason")))


def event_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the daily event CSV files that would not load cleanly, with the reasons."""
    return csv_rejects(read_table(spark, tables_dir, "landing_lines"))


def event_csv_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check of the daily event CSV files: values per column that do not fit the type."""
    return csv_type_check(read_table(spark, tables_dir, "landing_lines"))


def event_history_load(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Daily CSV files to one quoted play file, then three query tables keyed for three lookups.

    Within a key, a later line (by file name, then line number) replaces an
    earlier one.  Returns each written table's row count.
    """
    lines = read_table(spark, tables_dir, "landing_lines")
    n = buckets or default_buckets(spark)

    def out(*parts: str) -> str:
        return output_dir(spark, tables_dir, "event_history", *parts)

    # Parsed once; the play file and the three tables each read only their columns of that copy.
    parsed = consolidate_plays(lines).withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    write_parquet(parsed, out("parsed_plays"))
    plays = spark.read.parquet(out("parsed_plays"))
    write_quoted_csv(plays.select(*PLAY_FILE_COLUMNS), out("plays"))
    order = ["file_name", "path", "line_no"]
    items = latest_per_key(plays, ["sessionId", "itemInSession"], order, ["artist", "song", "length"])
    known = plays.filter(F.col("userId").isNotNull())
    playlist = latest_per_key(known, ["userId", "sessionId", "itemInSession"], order,
                              ["artist", "song", "firstName", "lastName"])
    listeners = latest_per_key(known, ["song", "userId"], order, ["firstName", "lastName"])
    t_items = write_keyed_table(spark, items.drop(*order), table_name(tables_dir, "eh_session_item"),
                                out("session_item"), ["sessionId"], ["sessionId", "itemInSession"], n)
    t_playlist = write_keyed_table(spark, playlist.drop(*order),
                                   table_name(tables_dir, "eh_user_session_playlist"),
                                   out("user_session_playlist"), ["userId", "sessionId"],
                                   ["userId", "sessionId", "itemInSession"], n)
    t_listeners = write_keyed_table(spark, listeners.drop(*order), table_name(tables_dir, "eh_song_listeners"),
                                    out("song_listeners"), ["song"], ["song", "userId"], n)
    written = spark.read.option("header", "true").csv(out("plays"))
    return count_rows("table_name", {"plays": written, "session_item": t_items,
                                     "user_session_playlist": t_playlist, "song_listeners": t_listeners})


# --------------------------------------------------------------------------- sessions and artists

def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known user's session: first and last event time, events, plays and distinct songs played.

    A grouped aggregate with a map-side partial step; the busiest user is
    spread over their many sessions.
    """
    log = _log(spark, tables_dir).filter(F.col("userId") != "")
    is_play = F.col("page") == PLAY_PAGE
    return (log.groupBy("userId", "sessionId")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"), F.count_if(is_play).alias("plays"),
                 F.count_distinct(F.when(is_play, F.col("song"))).alias("distinct_songs"))
            .select("userId", "sessionId", epoch_ms_to_timestamp("first_ts").alias("session_start"),
                    epoch_ms_to_timestamp("last_ts").alias("session_end"),
                    ((F.col("last_ts") - F.col("first_ts")) / F.lit(1000)).alias("duration_seconds"),
                    "events", "plays", "distinct_songs"))


SESSION_SUMMARY_SQL = """
SELECT userId, sessionId, make_timestamp((min(ts) // 1000) * 1000000) AS session_start,
       make_timestamp((max(ts) // 1000) * 1000000) AS session_end,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs
FROM song_log WHERE userId <> '' GROUP BY 1, 2
"""


def artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: plays and distinct known listeners."""
    plays = _plays(_log(spark, tables_dir)).filter(F.col("artist").isNotNull())
    return plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"))


ARTIST_REACH_SQL = """
SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM song_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1
"""


def churn_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known user: churned (confirmed a cancellation), downgraded, engagement counts and last level.

    One grouped aggregate; the last level is a ``max(struct)`` over the
    event order, so the busiest user is reduced inside each task first.
    """
    log = _log(spark, tables_dir).filter(F.col("userId") != "")
    page = F.col("page")
    last = F.max(F.struct("ts", "sessionId", "itemInSession", "level"))
    return (log.groupBy("userId")
            .agg(F.bool_or(page == "Cancellation Confirmation").alias("churned"),
                 F.bool_or(page == DOWNGRADE_PAGE).alias("downgraded"),
                 F.count_if(page == PLAY_PAGE).alias("plays"),
                 F.count_if(page == "Thumbs Up").alias("thumbs_up"),
                 F.count_if(page == "Thumbs Down").alias("thumbs_down"),
                 F.count_distinct("sessionId").alias("sessions"),
                 last.alias("last"))
            .select("userId", "churned", "downgraded", "plays", "thumbs_up", "thumbs_down", "sessions",
                    F.col("last.level").alias("last_level")))


CHURN_PROFILE_SQL = """
WITH ranked AS (
  SELECT userId, level, row_number() OVER (PARTITION BY userId
           ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST) AS rn
  FROM song_log WHERE userId <> '')
SELECT l.userId, bool_or(page = 'Cancellation Confirmation') AS churned,
       bool_or(page = 'Submit Downgrade') AS downgraded,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(DISTINCT sessionId) AS sessions,
       any_value(r.level) AS last_level
FROM song_log l JOIN ranked r ON r.userId = l.userId AND r.rn = 1
WHERE l.userId <> '' GROUP BY l.userId
"""


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event at which a known user's level differs from their previous event's (free ↔ paid).

    Events are ordered per user by time, session, item and page; the
    previous-event lookup is split by time bucket so the busiest user is not
    one task.
    """
    log = _log(spark, tables_dir).filter(F.col("userId") != "").select(
        "userId", "ts", "sessionId", "itemInSession", "page", "level")
    marked = previous_value(log, ["userId"], "ts", ["sessionId", "itemInSession", "page"], "level", "from_level")
    return (marked.filter(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("level")))
            .select("userId", "ts", "sessionId", "itemInSession", "from_level", F.col("level").alias("to_level")))


LEVEL_CHANGES_SQL = """
WITH r AS (
  SELECT userId, ts, sessionId, itemInSession, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page) AS prev
  FROM song_log WHERE userId <> '')
SELECT userId, ts, sessionId, itemInSession, prev AS from_level, level AS to_level FROM r
WHERE prev IS NOT NULL AND prev <> level
"""
