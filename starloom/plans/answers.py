"""Questions answered from stored tables: points of a session, and histories in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import number_in_order
from starloom.operators.relational import sort_rows
from starloom.plans import music
from starloom.plans.keyed import (event_records, find_session_item, find_session_playlist, find_song_listeners,
                                  listening_extract, session_item, song_listeners, user_session)
from starloom.session import scratch_path
from starloom.sources.sinks import sink_parquet, sink_sorted, store_and_read, write_concurrently
from starloom.sources.tables import read_table

ANSWER = ("question string, session_id int, item_in_session int, user_id int, artist string, song string, "
          "length float, first_name string, last_name string")
ASKED_ITEM = 4
HISTORY_ORDER = ["user_id", "session_id", "start_time", "song_id", "artist_id", "level", "location", "user_agent"]


def listening_history_answers(spark: SparkSession, extract: DataFrame, out: str, item: int = ASKED_ITEM) -> DataFrame:
    """What played at a point of the longest session, its playlist, and who else heard the song.

    The three keyed tables are stored below ``out``, each sorted by its key, and
    every question reads only the rows of its key.  The session is the one with
    the most rows among those that have the item; its first user is asked for.
    """
    extract = store_and_read(extract, "extract")
    tables = {"session_item": (session_item, ["session_id", "item_in_session"]),
              "user_session": (user_session, ["user_id", "session_id", "item_in_session"]),
              "song_listeners": (song_listeners, ["song", "user_id"])}
    write_concurrently({
        name: (lambda name=name, build=build, keys=keys: sink_sorted(build(extract), f"{out}/{name}", keys))
        for name, (build, keys) in tables.items()})
    items, sessions, listeners = (spark.read.parquet(f"{out}/{name}") for name in tables)
    answers = spark.createDataFrame([], ANSWER)
    longest = items.groupBy("session_id") \
        .agg(F.count("*").alias("rows"), F.bool_or(F.col("item_in_session") == item).alias("has_item")) \
        .where("has_item").orderBy(F.desc("rows"), "session_id").first()
    if longest is None:
        return answers
    session = longest["session_id"]
    played = find_session_item(items, session, item).withColumns(
        {"question": F.lit("session_item"), "session_id": F.lit(session), "item_in_session": F.lit(item)})
    answers = answers.unionByName(played, allowMissingColumns=True)
    user = sessions.where(F.col("session_id") == session).agg(F.min("user_id")).first()[0]
    if user is not None:
        playlist = find_session_playlist(sessions, user, session).withColumns(
            {"question": F.lit("session_playlist"), "session_id": F.lit(session), "user_id": F.lit(user)})
        answers = answers.unionByName(playlist.drop("position"), allowMissingColumns=True)
    song = played.first()["song"]
    if song is not None:
        heard = find_song_listeners(listeners, song).withColumns(
            {"question": F.lit("song_listeners"), "song": F.lit(song)})
        answers = answers.unionByName(heard, allowMissingColumns=True)
    return answers


def ordered_star_export(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write the lake star's tables in one global order each; return the plays with their position.

    Files read in the order of their names give a table's rows in order.
    """
    ordered = {
        "songs": sort_rows(music.dim_songs_lake(catalog), "song_id"),
        "artists": sort_rows(music.dim_artists_lake(catalog), "artist_id", descending=True),
        "users": sort_rows(music.dim_users_lake(log), "last_name"),
        "time": sort_rows(music.dim_time_lake(log), "start_time")}
    write_concurrently({name: (lambda name=name, df=df: sink_parquet(df, f"{out}/{name}"))
                        for name, df in ordered.items()})
    plays = music.fact_plays_lake(log, catalog).select(*HISTORY_ORDER)
    return number_in_order(plays, f"{out}/songplays", HISTORY_ORDER, "position").select("position", *HISTORY_ORDER)


def run_listening_history_answers(spark, root):
    extract = listening_extract(event_records(read_table(spark, root, "event_csv")), keep_order=True)
    return listening_history_answers(spark, extract, scratch_path(spark, "history"))


def run_ordered_star_export(spark, root):
    return ordered_star_export(spark, read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"),
                               scratch_path(spark, "ordered-star"))
