"""Stored tables: snapshots, merges of pieces and of keys."""

import json
import os

import pytest
from pyspark.sql import functions as F
from starloom.plans.loads import load_upsert_star, read_upsert_star
from starloom.session import scratch_path


def data_files(root):
    return {f"{folder}/{x}" for folder, _, names in os.walk(root.removeprefix("file:")) for x in names if x.endswith(".parquet")}


def by_day(spark, first, count):
    return spark.range(first, first + count).select("id", F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int") % 3).alias("day"))


def test_a_second_star_load_leaves_most_files(spark, tmp_path):
    # Made-up catalog and log records.
    song = dict(num_songs=1, artist_id="A", artist_latitude=None, artist_longitude=None, artist_location="X", artist_name="N",
                title="T", duration=1.5, year=2000)
    play = dict(artist="N", auth="Logged In", firstName="F", gender="F", itemInSession=0, lastName="L", length=1.5, level="free",
                location="X", method="PUT", page="NextSong", registration=1.0, sessionId=1, song="T", status=200, userAgent="a")
    trees = [(tmp_path / f"songs{n}", tmp_path / f"logs{n}") for n in (1, 2)]
    for (songs, logs), many in zip(trees, (300, 1)):
        songs.mkdir(), logs.mkdir()
        (songs / "a.json").write_text("\n".join(json.dumps(song | {"song_id": f"S{many}-{n}", "artist_id": f"A{n}"}) for n in range(many)))
        (logs / "b.json").write_text("\n".join(json.dumps(play | {"userId": str(n), "ts": 1541030400000 + n}) for n in range(many)))
    out = scratch_path(spark, "star")
    first = {x.table_name: x.row_count for x in load_upsert_star(spark, *map(str, trees[0]), out, "one").collect()}
    files = data_files(out)
    second = {x.table_name: x.row_count for x in load_upsert_star(spark, *map(str, trees[1]), out, "two", previous="one").collect()}
    assert first == {"songs": 300, "artists": 300, "users": 300, "time": 300, "songplays": 300}
    assert second == {"songs": 301, "artists": 300, "users": 300, "time": 301, "songplays": 301}
    # One bucket of songs, one time and one play: nothing else is written.
    assert files <= data_files(out) and len(data_files(out) - files) == 3
    assert read_upsert_star(spark, out, "one")["songplays"].count() == 300
    assert read_upsert_star(spark, out)["songplays"].agg(F.countDistinct("songplay_id"), F.max("songplay_id")).first() == (301, 301)
