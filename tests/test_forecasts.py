"""Churn forecasts and song recommendations, judged by what the log holds after the cutoff."""

import datetime as dt
import os

import duckdb
import pytest

from lakeworks.plans import charts, forecasts
from tests.oracle import assert_same_rows, data_dir, duckdb_rows

LOG = ("userId string, sessionId int, ts long, page string, artist string, song string, level string")
CUTOFF = dt.datetime(2026, 1, 21, tzinfo=dt.timezone.utc)
CUTOFF_MS = forecasts.epoch_ms(CUTOFF)
DAY = 86_400_000


def plays(user, songs, session=1, ts=CUTOFF_MS - DAY):
    return [(user, session, ts, "NextSong", "A", s, "free") for s in songs]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_leaving_users_get_higher_probabilities(spark, sf):
    rows = forecasts.churn_forecast(spark, data_dir(sf)).collect()
    _, left = duckdb_rows(data_dir(sf), """
        SELECT DISTINCT userId FROM song_log WHERE page IN ('Cancellation Confirmation', 'Submit Downgrade')
        AND make_timestamp(ts * 1000) >= '2026-11-21' AND make_timestamp(ts * 1000) < '2026-12-01'""")
    _, users = duckdb_rows(data_dir(sf), """
        SELECT DISTINCT userId FROM song_log WHERE userId <> '' AND make_timestamp(ts * 1000) < '2026-11-21'""")
    assert sorted(r.userId for r in rows) == sorted(u for u, in users)
    assert all(0 <= r.probability <= 1 for r in rows)
    left = {u for u, in left}
    gone = [r.probability for r in rows if r.userId in left]
    stay = [r.probability for r in rows if r.userId not in left]
    won = sum((g > s) + (g == s) / 2 for g in gone for s in stay)
    assert won / (len(gone) * len(stay)) >= 0.6


def test_churn_without_anything_to_learn(spark):
    empty = spark.createDataFrame([], LOG)
    assert forecasts.forecast_churn(empty, CUTOFF).collect() == []
    log = spark.createDataFrame(
        plays("1", ["x"]) + plays("", ["x"]) + plays(None, ["x"]) + plays("2", ["x"], ts=None)
        + plays("3", ["x"], ts=CUTOFF_MS), LOG)
    assert [tuple(r) for r in forecasts.forecast_churn(log, CUTOFF).collect()] == [("1", 0.0)]


def test_later_events_do_not_change_the_forecast(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "song_log.parquet"))
    cutoff = forecasts.CHURN_CUTOFF
    cut = log.filter(log.ts < forecasts.epoch_ms(cutoff))
    whole = {r.userId: r.probability for r in forecasts.forecast_churn(log, cutoff).collect()}
    known = {r.userId: r.probability for r in forecasts.forecast_churn(cut, cutoff).collect()}
    assert whole == pytest.approx(known, abs=1e-6)


def test_recommendations_are_new_to_their_listeners_and_often_played_later(spark, sf001):
    got = forecasts.song_recommendations(spark, sf001).toPandas()
    assert len(got) == len(got.drop_duplicates(["userId", "artist", "song"]))
    assert (got.groupby("userId")["rank"].agg(lambda r: sorted(r) == list(range(1, 11)))).all()
    con = duckdb.connect()
    con.register("got", got)
    con.execute(f"""CREATE TABLE plays AS SELECT userId, artist, song, make_timestamp(ts * 1000) < '2026-11-16' AS before
        FROM read_parquet('{sf001}/song_log.parquet')
        WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL AND song IS NOT NULL""")
    assert con.execute("SELECT count(DISTINCT userId) FROM plays WHERE before").fetchone()[0] == got["userId"].nunique()
    assert con.execute("SELECT count(*) FROM got SEMI JOIN (FROM plays WHERE before) USING (userId, artist, song)"
                       ).fetchone()[0] == 0
    hits = "SELECT count(*) FROM {} SEMI JOIN (FROM plays WHERE NOT before) USING (userId, artist, song)"
    con.execute("""CREATE TABLE popular AS
        WITH s AS (SELECT artist, song, count(*) AS n FROM plays WHERE before GROUP BY 1, 2),
        u AS (SELECT DISTINCT userId FROM plays WHERE before)
        SELECT userId, artist, song FROM (SELECT * FROM u, s) ANTI JOIN (FROM plays WHERE before) USING (userId, artist, song)
        QUALIFY row_number() OVER (PARTITION BY userId ORDER BY n DESC, artist, song) <= 10""")
    assert con.execute(hits.format("got")).fetchone()[0] >= 0.9 * con.execute(hits.format("popular")).fetchone()[0]


def test_recommendations_on_small_catalogues(spark):
    assert forecasts.recommend_songs(spark.createDataFrame([], LOG), CUTOFF).collect() == []
    log = spark.createDataFrame(
        plays("1", "abc") + plays("2", "ab", session=2) + plays("3", "d", session=None) + plays("", "e")
        + plays("2", "f", ts=CUTOFF_MS), LOG)
    got = {}
    for r in sorted(forecasts.recommend_songs(log, CUTOFF).collect(), key=lambda r: (r.userId, r.rank)):
        got.setdefault(r.userId, []).append(r.song)
    assert got == {"1": ["d"], "2": ["c", "d"], "3": ["a", "b", "c"]}


def test_most_played_unheard_songs(spark):
    history = {"1": [1, 2, 4, 7], "2": [5], "3": [1, 2, 3, 4, 5, 6]}
    rows = spark.createDataFrame([(u, i) for u, ids in history.items() for i in ids], "userId string, id long")
    got = {}
    for r in forecasts.most_played_unheard(rows, 4).collect():
        got.setdefault(r.userId, []).append(r.id)
    assert {u: sorted(i) for u, i in got.items()} == {
        u: [i for i in range(1, 20) if i not in ids][:4] for u, ids in history.items()}


def test_cut_sessions_give_the_same_partners(spark, sf0001):
    log = spark.read.parquet(os.path.join(sf0001, "song_log.parquet"))
    heard = (charts.named_plays(log).selectExpr("sessionId % 3 as sessionId", "abs(hash(artist, song)) as id").distinct())
    whole = charts.session_partners(heard, chunk=100_000).collect()
    assert len(whole) > 100 and sorted(whole) == sorted(charts.session_partners(heard, chunk=7).collect())


def test_also_played_songs_match(spark, sf0001):
    assert_same_rows(charts.also_played_songs(spark, sf0001), sf0001, charts.ALSO_PLAYED_SONGS_SQL)
