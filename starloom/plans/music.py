"""The music star in its three flavours, and the keyed listening tables.

``upsert`` loads by key-conflict rules (first catalog record per id wins,
users keep their first name and last level), ``warehouse`` by set-based
inserts from typed staging tables, and ``lake`` by de-duplicating the raw
records and writing Parquet.  The three give different rows on the same
input on purpose; each function documents its rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.ids import int_in_digits, int_in_digits_padded
from starloom.functions.timeparts import (calendar_parts, from_epoch_ms, utc_wallclock,
                                          whole_seconds)
from starloom.operators.keys import dense_id, first_per_key, unique_id
from starloom.operators.relational import dedupe_rows, distinct_records, filter_plays, latest_per_key, lookup_first
from starloom.plans.staging import (PADDED_USER_ID, STAGED_EVENTS_WHERE, STAGED_SONGS_WHERE, stage_log_events,
                                    stage_song_records)
from starloom.schemas import CATALOG_FIELDS, LOG_FIELDS
from starloom.sources.tables import read_table

# Load order of catalog records: by file, then by the record's own fields.
CATALOG_LOAD_ORDER = ["file_path", "title", "artist_id", "year", "duration"]
# Load order of log records: by time, then position in the session, then file.
LOG_LOAD_ORDER = ["ts", "sessionId", "itemInSession", "file_path"]
# Records tied on the load order are numbered by their remaining fields, so
# ids are reproducible.
LOG_TIE_BREAK = [f for f in LOG_FIELDS if f not in LOG_LOAD_ORDER]

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_SOURCE = [("artist_id", "artist_id"), ("name", "artist_name"), ("location", "artist_location"),
                 ("latitude", "artist_latitude"), ("longitude", "artist_longitude")]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
PLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def distinct_log(log: DataFrame, *columns: str) -> DataFrame:
    """Log records with exact repeats removed over the 18 record fields; all fields, or only ``columns``."""
    return distinct_records(log, LOG_FIELDS, *columns) if columns else dedupe_rows(log.select(*LOG_FIELDS))


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog records with exact repeats removed over the 10 record fields."""
    return dedupe_rows(catalog.select(*CATALOG_FIELDS))


def timed_plays(log: DataFrame) -> DataFrame:
    """Plays that carry a time."""
    return filter_plays(log).where(F.col("ts").isNotNull())


# ---------------------------------------------------------------- songs

def dim_songs_upsert(catalog: DataFrame) -> DataFrame:
    """One row per song_id from its first record in load order."""
    return first_per_key(catalog, ["song_id"], CATALOG_LOAD_ORDER,
                         ["title", "artist_id", "year", "duration"]).select(*SONG_COLUMNS)


def dim_songs_warehouse(staged_songs: DataFrame) -> DataFrame:
    """Every staged catalog record, repeats and conflicts included."""
    return staged_songs.select(*SONG_COLUMNS)


def dim_songs_lake(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog record, projected to the song columns."""
    return distinct_catalog(catalog).select(*SONG_COLUMNS)


# ---------------------------------------------------------------- artists

def _artist_projection(df: DataFrame) -> DataFrame:
    return df.select([F.col(src).alias(dst) for dst, src in ARTIST_SOURCE])


def dim_artists_upsert(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from the artist's first record in load order."""
    payload = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    first = first_per_key(catalog, ["artist_id"], CATALOG_LOAD_ORDER, payload)
    return _artist_projection(first)


def dim_artists_warehouse(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist descriptions of the staged catalog."""
    return _artist_projection(staged_songs).distinct()


def dim_artists_lake(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog record, projected to the artist columns."""
    return _artist_projection(distinct_catalog(catalog))


# ---------------------------------------------------------------- time

def _time_rows(start_ms: F.Column, convention: str, truncate: bool) -> list[F.Column]:
    start = whole_seconds(start_ms) if truncate else from_epoch_ms(start_ms)
    clock = utc_wallclock(F.floor(start_ms / 1000) * 1000 if truncate else start_ms)
    return [start.alias("start_time"), *calendar_parts(clock, convention)]


def dim_time_upsert(log: DataFrame) -> DataFrame:
    """One row per play (repeats included), in whole seconds; Monday is 0."""
    return timed_plays(log).select(*_time_rows(F.col("ts"), "monday0", truncate=True))


def dim_time_warehouse(staged_events: DataFrame) -> DataFrame:
    """One row per distinct play instant, milliseconds kept; Sunday is 0."""
    instants = filter_plays(staged_events).select("ts").distinct()
    return instants.select(*_time_rows(F.col("ts"), "sunday0", truncate=False))


def dim_time_lake(log: DataFrame) -> DataFrame:
    """One row per distinct whole second holding a play; Sunday is 1."""
    seconds = timed_plays(log).select(F.floor(F.col("ts") / 1000).alias("_s")).distinct()
    return seconds.select(*_time_rows(F.col("_s") * 1000, "sunday1", truncate=True))


# ---------------------------------------------------------------- users

def dim_users_upsert(log: DataFrame) -> DataFrame:
    """One row per user: name and gender as first seen, level as last seen.

    Plays are ordered by ts, sessionId, itemInSession and file_path; both
    picks are grouped aggregates, so a very active user never sits whole in
    one task.
    """
    plays = timed_plays(log).withColumn("user_id", int_in_digits_padded("userId")) \
        .where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in LOG_LOAD_ORDER])
    agg = plays.groupBy("user_id").agg(
        F.min(F.struct(order.alias("o"), F.col("firstName"), F.col("lastName"), F.col("gender"))).alias("f"),
        F.max(F.struct(order.alias("o"), F.col("level"), F.col("ts"))).alias("l"),
    )
    return agg.select("user_id", F.col("f.firstName").alias("first_name"),
                      F.col("f.lastName").alias("last_name"), F.col("f.gender").alias("gender"),
                      F.col("l.level").alias("level"))


def dim_users_warehouse(staged_events: DataFrame) -> DataFrame:
    """Each user's staged rows at the instant of their last play, ties and
    repeats kept, whatever their page."""
    rows = staged_events.where(F.col("userid").isNotNull())
    latest = latest_per_key(rows, ["userid"], "ts", where=F.col("page") == "NextSong")
    return latest.select(F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
                         F.col("lastname").alias("last_name"), "gender", "level")


def dim_users_lake(log: DataFrame) -> DataFrame:
    """Every distinct user profile seen in plays."""
    plays = filter_plays(log)
    return plays.select(int_in_digits("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level").distinct()


# ---------------------------------------------------------------- plays

def song_lookup_index(catalog: DataFrame) -> DataFrame:
    """Catalog records keyed by (title, artist_name, duration to 5 decimals);
    the lookup keeps the smallest song_id per key."""
    return catalog.where(F.col("song_id").isNotNull()).select(
        "title", "artist_name", F.col("duration").cast("decimal(18,5)").alias("_dur"), "song_id", "artist_id")


def number_and_match_plays(log: DataFrame, index: DataFrame, start: int = 1, id_bucket_ms: int = 60_000) -> DataFrame:
    """One row per play with dense ids from ``start`` in load order and the ids
    of its song in ``index`` (see :func:`song_lookup_index`).

    Plays are numbered first, from the log alone, and matched last.
    """
    plays = timed_plays(log).select(*LOG_FIELDS, "file_path")
    numbered = dense_id(plays, "songplay_id", LOG_LOAD_ORDER + LOG_TIE_BREAK, F.floor(F.col("ts") / id_bucket_ms),
                        start)
    matched = lookup_first(numbered.withColumn("_len", F.col("length").cast("decimal(18,5)")), index,
                           [("song", "title"), ("artist", "artist_name"), ("_len", "_dur")],
                           pick=["song_id", "artist_id"])
    return matched.select(
        "songplay_id", whole_seconds("ts").alias("start_time"), int_in_digits("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def fact_plays_upsert(log: DataFrame, catalog: DataFrame, id_bucket_ms: int = 60_000) -> DataFrame:
    """Exactly one row per play with dense ids 1..N in load order.

    Songs are found by title, artist name and duration (5 decimals); if
    several match, the smallest song_id.  Ids are numbered within time
    buckets of ``id_bucket_ms`` and offset by the sizes of earlier buckets.
    """
    return number_and_match_plays(log, song_lookup_index(catalog), id_bucket_ms=id_bucket_ms)


def fact_plays_warehouse(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every staged play left-joined to every staged song equal in title and
    artist name; several matches multiply the play, misses keep one row."""
    plays = filter_plays(staged_events)
    songs = staged_songs.select("title", "artist_name", "song_id", "artist_id")
    joined = plays.join(songs, (plays["song"] == songs["title"]) & (plays["artist"] == songs["artist_name"]), "left")
    out = joined.select(
        from_epoch_ms("ts").alias("start_time"), F.col("userid").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionid").alias("session_id"), "location",
        F.col("useragent").alias("user_agent"))
    return unique_id(out, "songplay_id").select(*PLAY_COLUMNS)


def fact_plays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """De-duplicated plays joined to every distinct catalog record equal in
    artist name and title; unmatched plays are dropped."""
    plays = filter_plays(distinct_log(log, "page", "ts", "userId", "level", "artist", "song", "sessionId", "location", "userAgent"))
    songs = distinct_catalog(catalog).select("title", "artist_name", "song_id", "artist_id")
    joined = plays.join(songs, (plays["artist"] == songs["artist_name"]) & (plays["song"] == songs["title"]), "inner")
    clock = utc_wallclock("ts")
    out = joined.select(
        whole_seconds("ts").alias("start_time"), int_in_digits("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), F.year(clock).alias("year"), F.month(clock).alias("month"))
    return unique_id(out, "songplay_id").select(*PLAY_COLUMNS, "year", "month")


# ---------------------------------------------------------------- runners over a table root

def _log(spark, root):
    return read_table(spark, root, "listen_log")


def _catalog(spark, root):
    return read_table(spark, root, "song_catalog")


def _staged_events(spark, root):
    return stage_log_events(_log(spark, root))[0]


def _staged_songs(spark, root):
    return stage_song_records(_catalog(spark, root))[0]


def run_dim_songs_upsert(spark, root):
    return dim_songs_upsert(_catalog(spark, root))


def run_dim_songs_warehouse(spark, root):
    return dim_songs_warehouse(_staged_songs(spark, root))


def run_dim_songs_lake(spark, root):
    return dim_songs_lake(_catalog(spark, root))


def run_dim_artists_upsert(spark, root):
    return dim_artists_upsert(_catalog(spark, root))


def run_dim_artists_warehouse(spark, root):
    return dim_artists_warehouse(_staged_songs(spark, root))


def run_dim_artists_lake(spark, root):
    return dim_artists_lake(_catalog(spark, root))


def run_dim_time_upsert(spark, root):
    return dim_time_upsert(_log(spark, root))


def run_dim_time_warehouse(spark, root):
    return dim_time_warehouse(_staged_events(spark, root))


def run_dim_time_lake(spark, root):
    return dim_time_lake(_log(spark, root))


def run_dim_users_upsert(spark, root):
    return dim_users_upsert(_log(spark, root))


def run_dim_users_warehouse(spark, root):
    return dim_users_warehouse(_staged_events(spark, root))


def run_dim_users_lake(spark, root):
    return dim_users_lake(_log(spark, root))


def run_fact_plays_upsert(spark, root):
    return fact_plays_upsert(_log(spark, root), _catalog(spark, root))


def run_fact_plays_warehouse(spark, root):
    return fact_plays_warehouse(_staged_events(spark, root), _staged_songs(spark, root))


def run_fact_plays_lake(spark, root):
    return fact_plays_lake(_log(spark, root), _catalog(spark, root))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)


_CAT_COLS = ", ".join(CATALOG_FIELDS)
_LOG_COLS = ", ".join(LOG_FIELDS)
_DIGITS_INT = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"


_TIE_SQL = ", ".join(f"{c} NULLS FIRST" for c in LOG_TIE_BREAK)


def _parts_sql(expr: str, weekday: str) -> str:
    return (f"CAST(hour({expr}) AS INTEGER) AS hour, CAST(day({expr}) AS INTEGER) AS day, "
            f"CAST(week({expr}) AS INTEGER) AS week, CAST(month({expr}) AS INTEGER) AS month, "
            f"CAST(year({expr}) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday")


DIM_SONGS_UPSERT_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, title, artist_id, year, duration) AS rn
  FROM song_catalog) WHERE rn = 1
"""

DIM_SONGS_WAREHOUSE_SQL = f"SELECT song_id, title, artist_id, year, duration FROM song_catalog WHERE {STAGED_SONGS_WHERE}"

DIM_SONGS_LAKE_SQL = f"SELECT song_id, title, artist_id, year, duration FROM (SELECT DISTINCT {_CAT_COLS} FROM song_catalog)"

DIM_ARTISTS_UPSERT_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, title, artist_id, year, duration,
         artist_name, artist_location NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_catalog) WHERE rn = 1
"""

DIM_ARTISTS_WAREHOUSE_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_catalog WHERE {STAGED_SONGS_WHERE}
"""

DIM_ARTISTS_LAKE_SQL = f"""
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM (SELECT DISTINCT {_CAT_COLS} FROM song_catalog)
"""

DIM_TIME_UPSERT_SQL = f"""
SELECT st AS start_time, {_parts_sql('st', 'isodow(st) - 1')} FROM (
  SELECT make_timestamp((ts // 1000) * 1000000) AS st FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

DIM_TIME_WAREHOUSE_SQL = f"""
SELECT st AS start_time, {_parts_sql('st', 'dayofweek(st)')} FROM (
  SELECT DISTINCT make_timestamp(ts * 1000) AS st FROM listen_log WHERE page = 'NextSong' AND {STAGED_EVENTS_WHERE})
"""

DIM_TIME_LAKE_SQL = f"""
SELECT st AS start_time, {_parts_sql('st', 'dayofweek(st) + 1')} FROM (
  SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS st FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

DIM_USERS_UPSERT_SQL = f"""
WITH p AS (SELECT *, {PADDED_USER_ID} AS user_id FROM listen_log
           WHERE page = 'NextSong' AND ts IS NOT NULL AND {PADDED_USER_ID} IS NOT NULL),
f AS (SELECT user_id, firstName, lastName, gender, row_number() OVER (PARTITION BY user_id ORDER BY ts,
        sessionId NULLS FIRST, itemInSession NULLS FIRST, file_path, firstName NULLS FIRST, lastName NULLS FIRST,
        gender NULLS FIRST) AS rn FROM p),
l AS (SELECT user_id, level, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC NULLS LAST,
        itemInSession DESC NULLS LAST, file_path DESC, level DESC NULLS LAST) AS rn FROM p)
SELECT f.user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM f JOIN l ON f.user_id = l.user_id AND l.rn = 1 WHERE f.rn = 1
"""

DIM_USERS_WAREHOUSE_SQL = f"""
WITH s AS (SELECT *, {PADDED_USER_ID} AS uid FROM listen_log WHERE {STAGED_EVENTS_WHERE}),
t AS (SELECT uid, max(ts) AS t FROM s WHERE page = 'NextSong' AND uid IS NOT NULL GROUP BY uid)
SELECT s.uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM s JOIN t ON s.uid = t.uid AND s.ts = t.t
"""

DIM_USERS_LAKE_SQL = f"""
SELECT DISTINCT {_DIGITS_INT} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT DISTINCT {_LOG_COLS} FROM listen_log) WHERE page = 'NextSong'
"""

FACT_PLAYS_UPSERT_SQL = f"""
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
idx AS (SELECT title, artist_name, dur, song_id, artist_id FROM (
  SELECT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS dur, song_id, artist_id,
         row_number() OVER (PARTITION BY title, artist_name, CAST(duration AS DECIMAL(18,5))
                            ORDER BY song_id, artist_id) AS rn FROM song_catalog) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST, file_path,
         {_TIE_SQL}) AS BIGINT) AS songplay_id,
       make_timestamp((ts // 1000) * 1000000) AS start_time, {_DIGITS_INT} AS user_id, level, idx.song_id,
       idx.artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM p LEFT JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name
                     AND CAST(p.length AS DECIMAL(18,5)) = idx.dur
"""

# The two facts with open ids, without their id column.
FACT_PLAYS_WAREHOUSE_ROWS_SQL = f"""
WITH se AS (SELECT *, {PADDED_USER_ID} AS uid FROM listen_log WHERE {STAGED_EVENTS_WHERE}),
ss AS (SELECT * FROM song_catalog WHERE {STAGED_SONGS_WHERE})
SELECT make_timestamp(se.ts * 1000) AS start_time, uid AS user_id, level, ss.song_id, ss.artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM se LEFT JOIN ss ON se.song = ss.title AND se.artist = ss.artist_name WHERE se.page = 'NextSong'
"""

FACT_PLAYS_LAKE_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log), c AS (SELECT DISTINCT {_CAT_COLS} FROM song_catalog)
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, {_DIGITS_INT} AS user_id, level, c.song_id,
       c.artist_id, sessionId AS session_id, location, userAgent AS user_agent,
       CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts * 1000)) AS INTEGER)
         AS month
FROM d JOIN c ON d.artist = c.artist_name AND d.song = c.title WHERE d.page = 'NextSong'
"""
