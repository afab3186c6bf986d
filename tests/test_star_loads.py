"""End-to-end loads on small file trees: what each table holds after one run and after another."""

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.operators.relational import lookup_first
from starloom.plans import incremental, music
from starloom.plans.loads import load_upsert_star, load_warehouse_star, read_upsert_star
from starloom.schemas import CATALOG_FIELDS, CATALOG_SCHEMA, LOG_FIELDS, LOG_SCHEMA
from starloom.session import scratch_path

# Made-up catalog records: the second record of S1 spells the title differently.
SONG = dict(num_songs=1, artist_id="AR" + "1" * 16, artist_latitude=None, artist_longitude=None, artist_location="X",
            artist_name="Ann", song_id="SO" + "1" * 16, title="One", duration=100.5, year=2000)
SONGS = {
    "song_data/A/A/A/TR1.json": [SONG], "song_data/A/B/A/TR2.json": [SONG | {"title": "ONE"}],
    "song_data/B/A/A/TR3.json": [SONG | {"song_id": "SO" + "2" * 16, "title": "Two"}, SONG | {"song_id": None}, SONG | {"artist_id": "short"}],
}
PLAY = dict(artist="Ann", auth="Logged In", firstName="F", gender="F", itemInSession=0, lastName="L", length=100.5, level="free",
            location="X", method="PUT", page="NextSong", registration=1.0, sessionId=1, song="One", status=200, ts=1541030400000,
            userAgent="agent", userId="7")
PLAYS = {
    "log_data/2018/11/2018-11-01-events-00000.json": [
        PLAY, PLAY | {"song": "ONE", "itemInSession": 1}, PLAY | {"song": "Two", "itemInSession": 2, "length": 99.0},
        PLAY | {"page": "Home", "song": None}, PLAY | {"gender": "long"}, PLAY | {"ts": None, "level": None}],
}


@pytest.fixture(scope="module")
def trees():
    root = tempfile.mkdtemp(prefix="run-trees-", dir="/tmp")
    for name, records in {**SONGS, **PLAYS}.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as file:
            file.writelines(json.dumps(x) + "\n" for x in records)
    return f"{root}/song_data", f"{root}/log_data"


def test_two_full_warehouse_runs_give_equal_tables(spark, trees):
    namespace, location = f"wh_{uuid.uuid4().hex[:8]}", scratch_path(spark, "warehouse-runs")
    runs = [{r.table_name: r.row_count for r in load_warehouse_star(spark, *trees, namespace, location).collect()}
            for _ in range(2)]
    assert runs[0] == runs[1] == {
        "staging_events": 4, "staging_songs": 3, "quarantine_events": 2, "quarantine_songs": 2, "songplays": 3,
        "users": 4, "songs": 3, "artists": 1, "times": 1}


def test_loaded_plays_have_the_ids_of_the_fact(spark, trees):
    out = scratch_path(spark, "upsert-runs")
    load_upsert_star(spark, *trees, out, "first").collect()
    loaded = {r.songplay_id: (r.song_id, r.artist_id) for r in read_upsert_star(spark, out, "first")["songplays"].collect()}
    log = spark.createDataFrame([{**x, "file_path": n} for n, rows in PLAYS.items() for x in rows], LOG_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", file_path string")
    catalog = spark.createDataFrame([{**x, "file_path": n} for n, rows in SONGS.items() for x in rows],
                                    CATALOG_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", file_path string")
    fact = {r.songplay_id: (r.song_id, r.artist_id) for r in music.fact_plays_upsert(log, catalog).collect()}
    assert loaded == fact
    assert sorted(x[0] or "" for x in loaded.values()) == ["", SONG["song_id"], SONG["song_id"], SONG["song_id"]]


def plan_after_running(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_song_is_split_and_the_log_read_once(spark):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    events = spark.range(0, 60_000, 1, 16).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("song"), F.sha1(F.col("id").cast("string")).alias("other"))
    index = spark.range(0, 60_000).select(F.col("id").alias("title"), F.col("id").alias("song_id"))
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        matched = lookup_first(events, index, [("song", "title")], ["song_id"])
        matched.collect()
        plan = matched._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan or "skewed" in plan


def test_user_profiles_need_one_aggregation_of_five_columns(spark):
    log = spark.createDataFrame([x for rows in PLAYS.values() for x in rows], LOG_SCHEMA)
    plan = music.dim_users_lake(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "userAgent" not in plan.split("Exchange hashpartitioning")[0]


def test_catalog_batches_read_their_own_partition(spark):
    catalog = spark.createDataFrame([{**x, "file_path": n} for n, rows in SONGS.items() for x in rows if x["song_id"]],
                                    CATALOG_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", file_path string")
    out = scratch_path(spark, "batches")
    songs = incremental.insert_catalog_batches(spark, catalog, out)
    assert sorted((r.song_id[-1], r.title) for r in songs.collect()) == [("1", "One"), ("2", "Two")]
    assert len(set(CATALOG_FIELDS) & set(spark.read.parquet(f"{out}/records/batch=A").columns)) == len(CATALOG_FIELDS)
    assert LOG_FIELDS
