"""Song charts: weekly top lists and songs played in the same sessions.

A song is an exact (artist, song title) pair; a play is a ``NextSong`` event
that names both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions import epoch_ms_to_date
from lakeworks.session import materialize, read_table


def named_plays(log: DataFrame) -> DataFrame:
    """Plays whose artist and song title are known."""
    return log.filter((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull())


def weekly_chart(log: DataFrame, places: int = 10) -> DataFrame:
    """The most played songs of each week (Monday to Sunday, UTC) with their place one week earlier.

    Plays are counted per week and song first, so only counts are ranked.
    The earlier place is looked up among the charted rows alone: a song's
    previous chart entry counts when it is exactly seven days older.
    """
    day = epoch_ms_to_date("ts")
    counts = (named_plays(log).groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"), "artist", "song")
              .agg(F.count(F.lit(1)).alias("plays")))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("plays"), "artist", "song"))
    chart = counts.withColumn("rank", place).filter(F.col("rank") <= places)
    entries = Window.partitionBy("artist", "song").orderBy("week_start")
    week_before = F.lag("week_start").over(entries) == F.date_sub("week_start", 7)
    return chart.select("week_start", "rank", "artist", "song", "plays",
                        F.when(week_before, F.lag("rank").over(entries)).alias("previous_rank"))


def weekly_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most played songs of every week, each with its place in the previous week's chart."""
    return weekly_chart(read_table(spark, tables_dir, "song_log"))


WEEKLY_SONG_CHART_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, artist, song, count(*) AS plays
  FROM song_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song) AS rank FROM c),
t AS (SELECT * FROM r WHERE rank <= 10)
SELECT t.week_start, t.rank, t.artist, t.song, t.plays, p.rank AS previous_rank
FROM t LEFT JOIN t p ON p.week_start + 7 = t.week_start AND p.artist = t.artist AND p.song = t.song
"""


def session_partners(heard: DataFrame, partners: int = 10, chunk: int = 500) -> DataFrame:
    """For each song id, the ids that share the most sessions with it: ``(id, other, sessions, rank)``.

    ``heard`` holds distinct ``(sessionId, id)`` rows; ties go to the smaller
    id.  A session of more than ``chunk`` songs is cut into parts of about
    that size and every part meets the whole session in a group of its own,
    so the pairs of one endless session are spread over many tasks.  Each pair
    is counted in one direction and mirrored after the count, which halves
    the rows that are shuffled.
    """
    sizes = heard.groupBy("sessionId").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("parts"))
    sized = heard.join(sizes, "sessionId")
    first = sized.select("sessionId", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id")
    second = sized.select("sessionId", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                          F.col("id").alias("other"))
    pairs = (first.join(second, ["sessionId", "part"]).filter(F.col("id") < F.col("other"))
             .groupBy("id", "other").agg(F.count(F.lit(1)).alias("sessions")))
    both = pairs.select(F.inline(F.array(F.struct("id", "other", "sessions"),
                                         F.struct(F.col("other").alias("id"), F.col("id").alias("other"), "sessions"))))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("sessions"), "other"))
    return both.withColumn("rank", place).filter(F.col("rank") <= partners)


def songs_played_together(log: DataFrame, partners: int = 10) -> DataFrame:
    """For each song, the songs that share the most listening sessions with it.

    Songs are numbered once in (artist, title) order, so sessions are paired
    on two small numbers that also break ties.
    """
    plays = named_plays(log).select("sessionId", "artist", "song").filter(F.col("sessionId").isNotNull())
    # Written once: the numbers follow the sort order and must not change between the uses below.
    songs = materialize(plays.select("artist", "song").distinct().orderBy("artist", "song")
                        .select(F.monotonically_increasing_id().alias("id"), "artist", "song"))
    top = session_partners(plays.distinct().join(songs, ["artist", "song"]).select("sessionId", "id"), partners)
    others = songs.select(F.col("id").alias("other"), F.col("artist").alias("other_artist"),
                          F.col("song").alias("other_song"))
    return top.join(songs, "id").join(others, "other").select("artist", "song", "rank", "other_artist", "other_song",
                                                              "sessions")


def also_played_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Listeners also played': the ten songs sharing the most sessions with each song."""
    return songs_played_together(read_table(spark, tables_dir, "song_log"))


ALSO_PLAYED_SONGS_SQL = """
WITH s AS (SELECT DISTINCT sessionId, artist, song FROM song_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
p AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
      FROM s a JOIN s b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song)
      GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song) AS rank
      FROM p)
SELECT artist, song, rank, other_artist, other_song, sessions FROM r WHERE rank <= 10
"""


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the listeners who started in one week, how many play songs in each later week.

    The log is first reduced to one row per listener and week.
    """
    week = F.to_date(F.date_trunc("week", F.timestamp_millis("ts")))
    active = (read_table(spark, tables_dir, "song_log").filter("page = 'NextSong' and userId <> ''")
              .select("userId", week.alias("week")).distinct())
    started = active.groupBy("userId").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    weeks_between = (F.datediff("week", "cohort_week") / 7).cast("int")
    heard = (started.select("cohort_week", F.explode("weeks").alias("week"))
             .groupBy("cohort_week", weeks_between.alias("weeks_after")).agg(F.count(F.lit(1)).alias("heard")))
    last = F.max(F.max(F.date_add("cohort_week", F.col("weeks_after") * 7))).over(Window.partitionBy())
    cohorts = heard.groupBy("cohort_week").agg(F.sum(F.when(F.col("weeks_after") == 0, F.col("heard"))).alias("members"), last.alias("last"))
    grid = cohorts.select("cohort_week", "members", F.explode(F.sequence(
        F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int"))).alias("weeks_after"))
    listeners = F.coalesce("heard", F.lit(0)).cast("bigint")
    return grid.join(heard, ["cohort_week", "weeks_after"], "left").select(
        "cohort_week", "weeks_after", listeners.alias("listeners"), (listeners / F.col("members")).alias("share"))


LISTENER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId AS u, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS w
           FROM song_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT u, min(w) AS cohort FROM a GROUP BY u), n AS (SELECT cohort, count(*) AS members FROM c GROUP BY cohort),
g AS (SELECT cohort, members, CAST(unnest(range(0, (SELECT max(w) FROM a) - cohort + 1, 7)) // 7 AS INTEGER) AS k FROM n)
SELECT g.cohort AS cohort_week, g.k AS weeks_after, count(a.u) AS listeners, count(a.u) / any_value(members) AS share
FROM g JOIN c ON c.cohort = g.cohort LEFT JOIN a ON a.u = c.u AND a.w = g.cohort + 7 * g.k GROUP BY 1, 2
"""
