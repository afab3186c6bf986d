"""Incremental loads: period backfills, user merges and catalog inserts.

Stored tables are only ever appended to or replaced by a new version, so a
rerun of any step is harmless and a failed step leaves the stored state as
it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.ids import int_in_digits_padded
from starloom.functions.timeparts import from_epoch_ms, utc_date
from starloom.operators.keys import first_per_key
from starloom.plans import music
from starloom.sources.sinks import load_period, versioned_path, write_concurrently
from starloom.sources.tables import read_table
from starloom.session import scratch_path

FILE_DATE = r"(\d{4}-\d{2}-\d{2})"


def file_date(col: str = "file_path"):
    """The YYYY-MM-DD date in a log file's name."""
    return F.to_date(F.regexp_extract(col, FILE_DATE, 1), "yyyy-MM-dd")


# ---------------------------------------------------------------- period backfill

def plays_by_day(log: DataFrame) -> DataFrame:
    """Plays with a time, with ``day``: the UTC date of ts (late records land
    on their true day, not their file's)."""
    return music.timed_plays(log).withColumn("day", utc_date("ts"))


def backfill_plays(log: DataFrame, path: str, first_day: str, last_day: str) -> None:
    """Load or reload the plays of ``[first_day, last_day]`` into the
    day-partitioned table at ``path``, replacing only those days."""
    load_period(plays_by_day(log), path, "day", first_day, last_day)


def plays_per_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy(F.col("day").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"))


# ---------------------------------------------------------------- users merge

ORDER = ["ts", "sessionId", "itemInSession", "file_path"]


def user_state(log: DataFrame) -> DataFrame:
    """Per user the first play (with name and gender) and the last play (with
    level), each carried with its full order key so later batches merge."""
    plays = music.timed_plays(log).withColumn("user_id", int_in_digits_padded("userId")) \
        .where(F.col("user_id").isNotNull())
    key = F.struct(*[F.col(c) for c in ORDER]).alias("k")
    return plays.groupBy("user_id").agg(
        F.min(F.struct(key, "firstName", "lastName", "gender")).alias("first"),
        F.max(F.struct(key, "level")).alias("last"))


def merge_user_state(stored: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Stored state merged with a new batch of log rows: the earliest first
    play and the latest last play win, whichever batch holds them, so a late
    record never overrides a level set by a later play and a repeated merge
    changes nothing."""
    both = stored.unionByName(user_state(batch_log))
    return both.groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def users_view(state: DataFrame) -> DataFrame:
    return state.select("user_id", F.col("first.firstName").alias("first_name"),
                        F.col("first.lastName").alias("last_name"), F.col("first.gender").alias("gender"),
                        F.col("last.level").alias("level"), from_epoch_ms("last.k.ts").alias("level_ts"))


def merge_users_at(spark: SparkSession, log: DataFrame, split: str, out: str) -> DataFrame:
    """Load the log files dated up to ``split`` into a users table, merge the
    later files into it, and return the merged users."""
    first = log.where(file_date() <= F.lit(split).cast("date"))
    second = log.where(~(file_date() <= F.lit(split).cast("date")) | file_date().isNull())
    v1 = versioned_path(out, "users_state", "batch1")
    user_state(first).write.mode("errorifexists").parquet(v1)
    v2 = versioned_path(out, "users_state", "batch2")
    merge_user_state(spark.read.parquet(v1), second).write.mode("errorifexists").parquet(v2)
    return users_view(spark.read.parquet(v2))


# ---------------------------------------------------------------- catalog inserts

def catalog_batch(col: str = "file_path"):
    """The first directory below ``song_data`` in a catalog file path."""
    return F.regexp_extract(col, r"^song_data/([^/]+)/", 1)


def insert_new_keys(stored: DataFrame, rows: DataFrame, keys: list[str], order: list[str],
                    cols: list[str]) -> DataFrame:
    """Rows to append for keys not yet stored: each new key's first row in
    ``order``.  Stored rows are never changed."""
    payload = [c for c in cols if c not in keys]
    fresh = first_per_key(rows, keys, order, payload).select(*cols)
    return fresh.join(stored.select(*keys), keys, "left_anti")


def insert_catalog_batches(spark: SparkSession, catalog: DataFrame, out: str) -> DataFrame:
    """Insert the catalog batch by batch (ascending first directory) into
    append-only songs and artists tables; returns the songs table.

    The catalog is first stored by batch, so each insert reads its own batch only.
    """
    by_batch = f"{out}/records"
    catalog.withColumn("batch", catalog_batch()).write.partitionBy("batch").parquet(by_batch)
    catalog = spark.read.option("basePath", by_batch).schema(T.StructType(
        [*catalog.schema.fields, T.StructField("batch", T.StringType())])).parquet(by_batch)
    songs_path, artists_path = f"{out}/songs", f"{out}/artists"
    song_cols = music.SONG_COLUMNS
    artist_rows = catalog.select("batch", *music.CATALOG_LOAD_ORDER, *[F.col(s).alias(d) for d, s in music.ARTIST_SOURCE
                                                              if d != "artist_id"])
    artist_cols = [d for d, _ in music.ARTIST_SOURCE]
    spark.createDataFrame([], catalog.select(*song_cols).schema).write.mode("errorifexists").parquet(songs_path)
    spark.createDataFrame([], artist_rows.select(*artist_cols).schema).write.mode("errorifexists").parquet(artists_path)
    batches = [r[0] for r in catalog.select("batch").distinct().orderBy("batch").collect()]
    for b in batches:
        rows = catalog.where(F.col("batch").eqNullSafe(b))
        new_songs = insert_new_keys(spark.read.parquet(songs_path), rows, ["song_id"], music.CATALOG_LOAD_ORDER,
                                    song_cols)
        new_artists = insert_new_keys(spark.read.parquet(artists_path), artist_rows.where(F.col("batch").eqNullSafe(b)),
                                      ["artist_id"], music.CATALOG_LOAD_ORDER, artist_cols)
        write_concurrently({"songs": lambda: new_songs.write.mode("append").parquet(songs_path),
                            "artists": lambda: new_artists.write.mode("append").parquet(artists_path)}, 2)
    return spark.read.parquet(songs_path)


# ---------------------------------------------------------------- runners over a table root

def run_log_period_backfill(spark, root):
    log = read_table(spark, root, "listen_log")
    span = plays_by_day(log).agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    path = scratch_path(spark, "plays-by-day")
    if span["a"] is not None:
        backfill_plays(log, path, str(span["a"]), str(span["b"]))
        return plays_per_day(spark, path)
    return spark.createDataFrame([], "day date, plays bigint")


def run_users_incremental_merge(spark, root):
    log = read_table(spark, root, "listen_log")
    span = log.agg(F.min(file_date()).alias("a"), F.max(file_date()).alias("b")).first()
    split = span["a"] + (span["b"] - span["a"]) / 2 if span["a"] is not None else "1970-01-01"
    return merge_users_at(spark, log, str(split), scratch_path(spark, "users-merge"))


def run_catalog_incremental_insert(spark, root):
    return insert_catalog_batches(spark, read_table(spark, root, "song_catalog"), scratch_path(spark, "catalog"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)

LOG_PERIOD_BACKFILL_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS plays
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

USERS_INCREMENTAL_MERGE_SQL = music.DIM_USERS_UPSERT_SQL.replace(
    "l AS (SELECT user_id, level,", "l AS (SELECT user_id, level, ts,").replace(
    "SELECT f.user_id, firstName AS first_name, lastName AS last_name, gender, level",
    "SELECT f.user_id, firstName AS first_name, lastName AS last_name, gender, level, "
    "make_timestamp(l.ts * 1000) AS level_ts")

CATALOG_INCREMENTAL_INSERT_SQL = music.DIM_SONGS_UPSERT_SQL
