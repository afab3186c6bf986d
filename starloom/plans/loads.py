"""End-to-end loads: raw files in, stored tables out, row counts back.

Each load reads its sources once, builds every table from the models, writes
them, and reports counts read back from what was written.  Tables a load
updates in place are written as a new version (the caller names the run),
because a job must never overwrite the folder it is reading.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.ids import int_in_digits
from starloom.operators.keys import insert_ignore, upsert_columns
from starloom.operators.quality import count_audit
from starloom.plans import keyed, music
from starloom.plans.staging import stage_log_events, stage_song_records, store_staging
from starloom.schemas import CATALOG_SCHEMA, LOG_SCHEMA, TableSpec
from starloom.sources.readers import (read_path_file, scan_csv_dir, scan_json_tree, stage_json_auto,
                                       stage_json_paths)
from starloom.sources.sinks import (append_table, reset_tables, sink_csv_quoted, sink_sorted, sink_versioned,
                                    store_and_read, versioned_path, write_concurrently)
from starloom.sources.tablestore import Snapshot, TableStore, empty_table

STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]
# The keys of tables that are merged by key; the others only grow.
BUCKETED = {"songs": ["song_id"], "artists": ["artist_id"], "users": ["user_id"]}

UPSERT_SPECS = {
    "songs": TableSpec("songs", T.StructType([
        T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType())]), key=("song_id",)),
    "artists": TableSpec("artists", T.StructType([
        T.StructField("artist_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType())]), key=("artist_id",)),
    "users": TableSpec("users", T.StructType([
        T.StructField("user_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()), T.StructField("first_seen", T.LongType()),
        T.StructField("last_seen", T.LongType())]), key=("user_id",)),
    "time": TableSpec("time", T.StructType([
        T.StructField("start_time", T.TimestampType()), T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()), T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType())])),
    "songplays": TableSpec("songplays", T.StructType([
        T.StructField("songplay_id", T.LongType()), T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()), T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType())]), key=("songplay_id",)),
}


def counts_of(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count)`` of stored Parquet tables."""
    return count_audit(spark, paths)


# ---------------------------------------------------------------- upsert star

def song_index(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist name, duration) to song and artist ids, from the stored
    songs and artists (an inner join: both must be known)."""
    return songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id").select(
        "title", "artist_name", F.col("duration").cast("decimal(18,5)").alias("_dur"), "song_id", "artist_id")


def read_upsert_star(spark: SparkSession, out: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The five tables as a run left them, by default the last one."""
    store = TableStore(spark, out)
    snapshot = store.snapshot(run_id)
    return {name: store.read(snapshot, name).drop("bucket") for name in STAR_TABLES}


def load_upsert_star(spark: SparkSession, songs_root: str, logs_root: str, out: str, run_id: str,
                     previous: str | None = None, id_bucket_ms: int = 60_000) -> DataFrame:
    """Load the catalog, then the log, into the upsert star.

    Songs and artists keep the first record per id (stored rows win), users
    keep their first name and gender and take the last level, time and
    songplays append.  With ``previous`` the tables of that run are the
    stored state; without it the five tables are first created empty.
    Play ids continue after the largest stored id.  Returns row counts.

    What a run writes grows with what it brings: new plays and times, and the hash
    buckets of songs, artists and users in which a row is new or different.  All
    tables are published together at the end.
    """
    store = TableStore(spark, out)
    latest = store.snapshot().number
    stored = store.snapshot(previous) if previous else Snapshot({
        name: empty_table(spec.schema, keyed=name in BUCKETED) for name, spec in UPSERT_SPECS.items()})
    tables = {name: store.read(stored, name).drop("bucket") for name in STAR_TABLES}
    # Opening many small files takes longest, so each is opened once.
    catalog = store_and_read(scan_json_tree(spark, songs_root, CATALOG_SCHEMA), "catalog")
    log = store_and_read(scan_json_tree(spark, logs_root, LOG_SCHEMA), "log")
    plays = music.timed_plays(log)
    incoming = {
        "songs": catalog.select(*music.CATALOG_LOAD_ORDER, "song_id"),
        "artists": catalog.select(*music.CATALOG_LOAD_ORDER, *[F.col(src).alias(dst) for dst, src in music.ARTIST_SOURCE
                                                               if dst != "artist_id"]),
        "users": plays.withColumn("user_id", int_in_digits("userId")).where(F.col("user_id").isNotNull())
                      .select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                              "gender", "level", F.col("ts").alias("first_seen"), F.col("ts").alias("last_seen"),
                              "sessionId", "itemInSession", "file_path"),
    }
    rules = {
        "songs": lambda old, new: insert_ignore(old, new, ["song_id"], music.CATALOG_LOAD_ORDER),
        "artists": lambda old, new: insert_ignore(old, new, ["artist_id"], music.CATALOG_LOAD_ORDER),
        "users": lambda old, new: upsert_columns(old, new, ["user_id"], ["level", "last_seen"],
                                                 ["first_seen", "sessionId", "itemInSession", "file_path"]),
    }
    start = tables["songplays"].agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0] + 1
    # Plays are matched to catalog records, which hold every spelling of a title,
    # and to the songs of earlier runs.
    index = music.song_lookup_index(catalog).unionByName(song_index(tables["songs"], tables["artists"]))
    writes = {name: (lambda name=name: store.merge_keys(stored, name, incoming[name], BUCKETED[name], rules[name]))
              for name in BUCKETED}
    writes["time"] = lambda: store.append(stored, "time", music.dim_time_upsert(log))
    writes["songplays"] = lambda: store.append(stored, "songplays", music.number_and_match_plays(log, index, start, id_bucket_ms))
    loaded = Snapshot({name: changed.tables[name] for name, changed in write_concurrently(writes).items()},
                      label=run_id, number=latest)
    for name in ("time", "songplays"):
        loaded = store.merge_pieces(loaded, name)
    store.publish(loaded)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in read_upsert_star(spark, out, run_id).items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- keyed tables

KEYED_TABLES = {"session_item": keyed.session_item, "user_session": keyed.user_session,
                "song_listeners": keyed.song_listeners}
KEYED_KEYS = {"session_item": ["session_id", "item_in_session"],
              "user_session": ["user_id", "session_id", "item_in_session"],
              "song_listeners": ["song", "user_id"]}


def load_keyed_tables(spark: SparkSession, csv_root: str, out: str, run_id: str) -> DataFrame:
    """Event CSV files to the quoted-CSV extract and three keyed tables, each
    stored ordered by its key.  Returns row counts."""
    records = scan_csv_dir(spark, csv_root, keep_order=True).withColumnRenamed("record_order", "line_no")
    extract = store_and_read(keyed.listening_extract(records, keep_order=True), "extract")
    extract_path = versioned_path(out, "extract", run_id)
    sink_csv_quoted(extract.select(*keyed.EXTRACT_COLUMNS), extract_path, mode="errorifexists")
    paths = {name: versioned_path(out, name, run_id) for name in KEYED_TABLES}
    write_concurrently({name: (lambda name=name, build=build: sink_sorted(build(extract), paths[name],
                                                                          KEYED_KEYS[name]))
                        for name, build in KEYED_TABLES.items()})
    extract_count = spark.read.options(header="true", multiLine="true", escape='"').csv(extract_path) \
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("extract").alias("table_name"), "row_count")
    return extract_count.unionByName(counts_of(spark, paths))


# ---------------------------------------------------------------- warehouse star

# Positional JSONPaths of the events staging table, in column order.
EVENT_JSON_PATHS = [
    ("artist", "$.artist", T.StringType()), ("auth", "$.auth", T.StringType()),
    ("firstName", "$.firstName", T.StringType()), ("gender", "$.gender", T.StringType()),
    ("itemInSession", "$.itemInSession", T.IntegerType()), ("lastName", "$.lastName", T.StringType()),
    ("length", "$.length", T.DoubleType()), ("level", "$.level", T.StringType()),
    ("location", "$.location", T.StringType()), ("method", "$.method", T.StringType()),
    ("page", "$.page", T.StringType()), ("registration", "$.registration", T.DoubleType()),
    ("sessionId", "$.sessionId", T.IntegerType()), ("song", "$.song", T.StringType()),
    ("status", "$.status", T.IntegerType()), ("ts", "$.ts", T.LongType()),
    ("userAgent", "$.userAgent", T.StringType()), ("userId", "$.userId", T.StringType()),
]


def stage_mapped_events(spark: SparkSession, deliveries: Mapping[str, str], out: str) -> DataFrame:
    """Stage log deliveries of any layout; returns the accepted records of all.

    ``deliveries`` names the path file of each folder of JSON Lines files, which
    alone says where the staging columns lie in its records.  Rejected records go
    to ``quarantine_events`` below ``out``, with the rules they broke.
    """
    columns = [(name, kind) for name, _, kind in EVENT_JSON_PATHS]
    records = [stage_json_paths(spark, folder, read_path_file(spark, path_file, columns))
               for folder, path_file in deliveries.items()]
    return store_staging(*stage_log_events(reduce(DataFrame.unionByName, records)), out, "events")


def _spec_of(name: str, df: DataFrame) -> TableSpec:
    return TableSpec(name, df.schema)


def load_warehouse_star(spark: SparkSession, songs_root: str, logs_root: str, namespace: str, location: str,
                        log_paths: str | None = None) -> DataFrame:
    """Reset staging, quarantine and star tables, bulk-load both sources into
    staging, then fill the star by set-based inserts from staging only.

    ``log_paths`` is the path file of logs in another layout than the usual one.
    Inserts append; running them again without a reset duplicates rows.
    Returns row counts of all nine tables.
    """
    columns = [(name, kind) for name, _, kind in EVENT_JSON_PATHS]
    events_raw = stage_json_paths(spark, logs_root, read_path_file(spark, log_paths, columns) if log_paths else EVENT_JSON_PATHS)
    # Opening many small files takes longest, so each is opened once.
    songs_raw = store_and_read(stage_json_auto(spark, songs_root, CATALOG_SCHEMA), "catalog")
    staged_events, bad_events = stage_log_events(events_raw)
    staged_songs, bad_songs = stage_song_records(songs_raw)
    # The star as built from staging, here only to declare the table schemas.
    star = {
        "songplays": music.fact_plays_warehouse(staged_events, staged_songs),
        "users": music.dim_users_warehouse(staged_events),
        "songs": music.dim_songs_warehouse(staged_songs),
        "artists": music.dim_artists_warehouse(staged_songs),
        "times": music.dim_time_warehouse(staged_events),
    }
    staging = {"staging_events": staged_events, "staging_songs": staged_songs,
               "quarantine_events": bad_events, "quarantine_songs": bad_songs}
    specs = [_spec_of(n, df) for n, df in {**staging, **star}.items()]
    names = reset_tables(spark, namespace, specs, location)
    for name, df in staging.items():
        append_table(df, names[name])
    insert_star_from_staging(spark, names)
    parts = [spark.table(names[n]).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in [*staging, *star]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_star_from_staging(spark: SparkSession, names: Mapping[str, str]) -> None:
    """Fill the five star tables from the stored staging tables only, by
    appending inserts; running it again without a reset duplicates rows."""
    stored_events = spark.table(names["staging_events"])
    stored_songs = spark.table(names["staging_songs"])
    star = {
        "songplays": music.fact_plays_warehouse(stored_events, stored_songs),
        "users": music.dim_users_warehouse(stored_events),
        "songs": music.dim_songs_warehouse(stored_songs),
        "artists": music.dim_artists_warehouse(stored_songs),
        "times": music.dim_time_warehouse(stored_events),
    }
    for name, df in star.items():
        append_table(df, names[name])


# ---------------------------------------------------------------- lake star

LAKE_PARTITIONS = {"songs": ["year", "artist_id"], "time": ["year", "month"], "songplays": ["year", "month"]}


def load_lake_star(spark: SparkSession, songs_root: str, logs_root: str, out: str, run_id: str) -> DataFrame:
    """JSON trees to five Parquet tables under run-specific paths, songs
    partitioned by year and artist, time and songplays by year and month."""
    # Opening many small files takes longest, so each is opened once.
    catalog = store_and_read(scan_json_tree(spark, songs_root, CATALOG_SCHEMA), "catalog")
    log = store_and_read(scan_json_tree(spark, logs_root, LOG_SCHEMA), "log")
    tables = {
        "songs": music.dim_songs_lake(catalog),
        "artists": music.dim_artists_lake(catalog),
        "users": music.dim_users_lake(log),
        "time": music.dim_time_lake(log),
        "songplays": music.fact_plays_lake(log, catalog),
    }
    paths = write_concurrently({
        name: (lambda df=df, name=name: sink_versioned(df, out, name, run_id, by=LAKE_PARTITIONS.get(name, ()),
                                                             many_folders=name == "songs"))
        for name, df in tables.items()})
    return counts_of(spark, paths)
