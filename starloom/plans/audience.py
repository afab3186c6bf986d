"""Who listens to what, and who comes back: reach, retention and recommendations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.ids import int_in_digits
from starloom.functions.timeparts import utc_date
from starloom.operators.relational import filter_plays, match_inner
from starloom.plans.music import distinct_log
from starloom.sources.sinks import store_and_read
from starloom.sources.tables import read_table

RECOMMENDED_FROM = "2019-01-01"
RECOMMENDATIONS = 10
# Groups of listeners of like taste, and how much all listeners' choice counts
# beside a group's own.
TASTES = 8
COMMON_WEIGHT = 0.5


def artist_session_reach(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog artist: the distinct sessions in which it was played.

    A session is a distinct pair of session id and user; plays without a
    session id belong to none.
    """
    plays = filter_plays(log).select("song", "artist", "sessionId", int_in_digits("userId").alias("user_id")).distinct()
    artists = catalog.select("title", "artist_name", "artist_id").distinct()
    sessions = match_inner(plays, artists, [("song", "title"), ("artist", "artist_name")]) \
        .select("artist_id", "sessionId", "user_id").distinct()
    return sessions.groupBy("artist_id").agg(F.count("sessionId").alias("sessions"))


def catalog_location_drift(catalog: DataFrame) -> DataFrame:
    """Artists whose records give different locations: each with its number of songs."""
    songs = catalog.where("artist_location <> ''").groupBy("artist_id", F.col("artist_location").alias("location")) \
        .agg(F.countDistinct("song_id").alias("songs"))
    return songs.withColumn("locations", F.count("*").over(Window.partitionBy("artist_id"))) \
        .where("locations > 1").drop("locations")


def weekly_listener_retention(log: DataFrame) -> DataFrame:
    """Of those who first played in a week, how many play in each later week."""
    weeks = filter_plays(log).where("ts IS NOT NULL") \
        .select(int_in_digits("userId").alias("user_id"), F.trunc(utc_date("ts"), "week").alias("week")) \
        .where("user_id IS NOT NULL").distinct()
    first = Window.partitionBy("user_id")  # one row per user and week
    active = weeks.withColumn("cohort_week", F.min("week").over(first)) \
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")) \
        .agg(F.count("*").alias("listeners"))
    sizes = active.where("weeks_since = 0").select("cohort_week", F.col("listeners").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "listeners", "cohort_size",
                                                    (F.col("listeners") / F.col("cohort_size")).alias("retained_share"))


def listener_tastes(played: DataFrame) -> DataFrame:
    """(user_id, taste): groups of listeners whose own plays are alike.

    ``played`` has user_id, song_id and plays.
    """
    ratings = played.select("user_id", F.pmod(F.xxhash64("song_id"), F.lit((1 << 31) - 1)).cast("int").alias("item"),
                            F.col("plays").cast("float"))
    model = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=8, maxIter=5, seed=1)
    users = model.fit(ratings).userFactors.select(F.col("id").alias("user_id"), array_to_vector("features").alias("features"))
    return KMeans(k=TASTES, seed=1).fit(users).transform(users).select("user_id", F.col("prediction").alias("taste"))


def song_recommendations(log: DataFrame, catalog: DataFrame, cutoff: str = RECOMMENDED_FROM,
                         most: int = RECOMMENDATIONS) -> DataFrame:
    """Songs each listener hasn't played, in the order of their taste group.

    A group ranks songs by how many of its members listened to them, with the
    choice of all listeners mixed in.  A user who played n songs finds the next
    ones within the first n + ``most`` ranks, so no user meets every song.
    """
    plays = filter_plays(distinct_log(log, "page", "ts", "userId", "song", "artist")) \
        .where(F.col("ts") < F.unix_millis(F.lit(cutoff).cast("timestamp"))) \
        .withColumn("user_id", int_in_digits("userId")).where("user_id IS NOT NULL") \
        .groupBy("song", "artist", "user_id").agg(F.count("*").alias("plays"))
    songs = catalog.select("title", "artist_name", "song_id").distinct()
    played = store_and_read(match_inner(plays, songs, [("song", "title"), ("artist", "artist_name")])
                            .groupBy("user_id", "song_id").agg(F.sum("plays").alias("plays")), "played-songs")
    if played.isEmpty():
        return played.select("user_id", F.lit(1).alias("rank"), "song_id")
    tastes = store_and_read(listener_tastes(played), "tastes")
    members = tastes.groupBy("taste").agg(F.count("*").alias("members"))
    common = played.groupBy("song_id").agg((F.count("*") / F.lit(tastes.count())).alias("common"))
    chosen = played.join(tastes, "user_id").groupBy("taste", "song_id").agg(F.count("*").alias("listeners"))
    # Every group ranks all songs; the groups are few.
    ranked = common.select("song_id", "common", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1))).alias("taste")) \
        .join(members, "taste").join(chosen, ["taste", "song_id"], "left") \
        .select("taste", "song_id", (F.coalesce("listeners", F.lit(0)) / F.col("members")
                                     + COMMON_WEIGHT * F.col("common")).alias("liking"))
    needs = played.groupBy("user_id").agg((F.count("*") + most).alias("needed"))
    deepest = needs.agg(F.max("needed")).first()[0]
    order = Window.partitionBy("taste").orderBy(F.desc("liking"), "song_id")
    lists = store_and_read(ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= deepest)
                           .select("taste", "place", "song_id"), "taste-lists")
    offered = needs.join(tastes, "user_id") \
        .select("user_id", "taste", F.explode(F.sequence(F.lit(1), F.col("needed").cast("int"))).alias("place")) \
        .join(lists, ["taste", "place"]).join(played.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti")
    return offered.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("place"))) \
        .where(F.col("rank") <= most).select("user_id", "rank", "song_id")


def run_artist_session_reach(spark, root):
    return artist_session_reach(read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"))


def run_catalog_location_drift(spark, root):
    return catalog_location_drift(read_table(spark, root, "song_catalog"))


def run_weekly_listener_retention(spark, root):
    return weekly_listener_retention(read_table(spark, root, "listen_log"))


def run_song_recommendations(spark, root):
    return song_recommendations(read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"))
