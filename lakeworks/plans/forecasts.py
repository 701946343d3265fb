"""Jobs that learn from the event log: who is about to leave, and what a listener may like next.

Both look only at events before a cutoff, so a past cutoff shows how well they
would have done: compare their answers with what the log holds after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.keys import dense_surrogate_key
from lakeworks.plans.charts import named_plays, session_partners
from lakeworks.session import materialize, read_table

CHURN_PAGES = ["Cancellation Confirmation", "Submit Downgrade"]
CHURN_CUTOFF = dt.datetime(2026, 11, 21, tzinfo=dt.timezone.utc)
SONGS_CUTOFF = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)

# Pages whose visits are counted as signs of a user's mood, by feature name.
COUNTED_PAGES = {
    "plays": ["NextSong"], "likes": ["Thumbs Up", "Add to Playlist", "Add Friend"], "dislikes": ["Thumbs Down"],
    "adverts": ["Roll Advert"], "errors": ["Error"], "visits": ["Home"], "help": ["Help", "Settings", "Save Settings"],
    "leaving": ["Downgrade", "Cancel"], "left": CHURN_PAGES,
}
FEATURES = [*COUNTED_PAGES, "sessions", "paid", "idle_days"]


def epoch_ms(moment: dt.datetime) -> int:
    """Epoch milliseconds of a moment that carries its time zone."""
    return int(moment.timestamp() * 1000)


# --------------------------------------------------------------------------- churn

def user_activity(log: DataFrame, until_ms: int, days: int) -> DataFrame:
    """One row of features per known user with an event before ``until_ms``.

    Visits are counted over the last ``days`` days and taken as logarithms;
    ``paid`` is the share of those events on the paid level and ``idle_days``
    the time since the user's last event.  One aggregate with a map-side step,
    so a user who holds a large share of the log costs no more than others.
    """
    recent = F.col("ts") >= until_ms - days * 86_400_000
    counts = [F.log1p(F.count(F.when(recent & F.col("page").isin(pages), 1))).alias(name)
              for name, pages in COUNTED_PAGES.items()]
    paid = F.avg(F.when(recent, (F.coalesce("level", F.lit("")) == "paid").cast("double")))
    return (log.filter((F.col("userId") != "") & (F.col("ts") < until_ms)).groupBy("userId")
            .agg(*counts, F.log1p(F.approx_count_distinct(F.when(recent, F.col("sessionId")))).alias("sessions"),
                 F.coalesce(paid, F.lit(0.0)).alias("paid"),
                 F.log1p((F.lit(until_ms) - F.max("ts")) / 86_400_000).alias("idle_days")))


def churned_users(log: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
    """Users who confirmed a cancellation or submitted a downgrade within the period."""
    return (log.filter((F.col("ts") >= from_ms) & (F.col("ts") < until_ms) & F.col("page").isin(CHURN_PAGES))
            .select("userId").distinct())


def forecast_churn(log: DataFrame, cutoff: dt.datetime, days: int = 10) -> DataFrame:
    """Probability that each user leaves or downgrades within ``days`` days from ``cutoff``.

    A logistic regression learns from the period of the same length just
    before the cutoff: what users did up to its start, and who left in it.
    It then reads what they did up to the cutoff.  If nobody or everybody left
    in the learning period there is nothing to tell users apart, and all get
    the share of users who left (0 for a log that is too short to learn from).
    """
    end, start = epoch_ms(cutoff), epoch_ms(cutoff) - days * 86_400_000
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    left = churned_users(log, start, end).withColumn("label", F.lit(1.0))
    known = user_activity(log, start, days).join(left, "userId", "left").fillna(0.0, ["label"])
    # The fit passes over these rows many times; they are one short row per user.
    examples = materialize(vector.transform(known).select("features", "label"))
    share = examples.agg(F.avg("label")).first()[0] or 0.0
    users = user_activity(log, end, days)
    if share in (0.0, 1.0):
        return users.select("userId", F.lit(share).alias("probability"))
    model = LogisticRegression(regParam=0.02).fit(examples)
    return model.transform(vector.transform(users)).select(
        "userId", vector_to_array("probability")[1].alias("probability"))


def churn_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CHURN_CUTOFF) -> DataFrame:
    """How likely each user is to cancel or downgrade in the ten days from the cutoff."""
    return forecast_churn(read_table(spark, tables_dir, "song_log"), cutoff)


# --------------------------------------------------------------------------- recommendations

def most_played_unheard(history: DataFrame, count: int) -> DataFrame:
    """For each user, the ``count`` most played songs they have not played: ``(userId, id)``.

    ``history`` holds distinct ``(userId, id)`` rows, where ids number the songs
    from 1 in order of plays.  The n-th song missing from a user's history has
    the number n plus the heard songs before it, and a heard song lies before
    it when fewer than n songs are missing up to there.  So ``count`` counters
    per user find them without setting users against songs.  Numbers past the
    last song stand for users who have heard nearly everything.
    """
    nth_heard = F.row_number().over(Window.partitionBy("userId").orderBy("id"))
    missing = history.select("userId", (F.col("id") - nth_heard).alias("missing"))
    numbers = [(F.count(F.when(F.col("missing") < n, 1)) + n).alias(f"n{n}") for n in range(1, count + 1)]
    found = missing.groupBy("userId").agg(*numbers)
    return found.select("userId", F.explode(F.array(*[f"n{n}" for n in range(1, count + 1)])).alias("id"))


def recommend_songs(log: DataFrame, cutoff: dt.datetime, count: int = 10, prior_sessions: int = 100) -> DataFrame:
    """``count`` songs for each listener that they had not played before ``cutoff``, best first.

    A song scores by how often it is played in the sessions of each song that
    the listener knows.  ``prior_sessions`` sessions of average taste are added
    to every known song, so a rarely played one says little and popular songs
    win where nothing better is known.  Candidates are the closest partners
    of the known songs and the most played unheard songs, which always fill
    the list unless the catalogue runs out.
    """
    plays = (named_plays(log).filter((F.col("userId") != "") & (F.col("ts") < epoch_ms(cutoff)))
             .select("userId", "sessionId", "artist", "song"))
    counted = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    songs = materialize(dense_surrogate_key(counted.orderBy(F.desc("plays"), "artist", "song"), "id"))
    heard = materialize(plays.distinct().join(songs, ["artist", "song"]).select("userId", "sessionId", "id"))

    in_sessions = heard.filter("sessionId is not null").select("sessionId", "id").distinct()
    sessions = in_sessions.groupBy("id").agg(F.count(F.lit(1)).alias("sessions"))
    total = max(in_sessions.select("sessionId").distinct().count(), 1)
    weight = 1 / (F.coalesce("sessions", F.lit(0)) + prior_sessions)
    weights = songs.select("id").join(sessions, "id", "left").select(
        "id", weight.alias("weight"), (F.coalesce("sessions", F.lit(0)) / total).alias("popularity"))

    history = heard.select("userId", "id").distinct()
    taste = (history.join(weights, "id").groupBy("userId")
             .agg((F.sum("weight") * prior_sessions).alias("average_taste")))
    partners = (session_partners(in_sessions, count).join(weights, "id")
                .select("id", "other", (F.col("sessions") * F.col("weight")).alias("closeness")))
    close = history.join(partners, "id").select("userId", F.col("other").alias("id"), "closeness")
    candidates = (close.unionByName(most_played_unheard(history, count).withColumn("closeness", F.lit(0.0)))
                  .groupBy("userId", "id").agg(F.sum("closeness").alias("closeness"))
                  .join(history, ["userId", "id"], "left_anti"))
    score = F.round(F.col("closeness") + F.col("average_taste") * F.col("popularity"), 12)
    scored = candidates.join(taste, "userId").join(weights, "id").select("userId", "id", score.alias("score"))
    place = F.row_number().over(Window.partitionBy("userId").orderBy(F.desc("score"), "id"))
    best = scored.select("userId", "id", place.alias("rank")).filter(F.col("rank") <= count)
    return best.join(songs, "id").select("userId", "rank", "artist", "song")


def song_recommendations(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = SONGS_CUTOFF) -> DataFrame:
    """Ten songs for each listener that they have not played yet, learned from what all listeners play."""
    return recommend_songs(read_table(spark, tables_dir, "song_log"), cutoff)
