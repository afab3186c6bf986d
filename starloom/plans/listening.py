"""Reports on listening activity: what is played, by whom, when and how.

Plays are log rows whose page is exactly ``NextSong``; unless a report says
otherwise, exact repeated records are removed first.  Every report
pre-aggregates plays to the grain it needs before any join, so the joins see
one row per (song, artist[, user]) instead of one per play, and a hot song or
user is combined map-side instead of skewing a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.ids import int_in_digits, int_in_digits_padded
from starloom.functions.timeparts import from_epoch_ms, utc_date, utc_wallclock
from starloom.operators.keys import previous_in_order
from starloom.operators.relational import filter_plays, row_digest
from starloom.plans.music import distinct_log
from starloom.schemas import LOG_FIELDS
from starloom.schemas import CATALOG_FIELDS
from starloom.sources.tables import read_table


def _match_index(catalog: DataFrame, *cols: str) -> DataFrame:
    """Distinct (title, artist_name, cols...) of the catalog."""
    return catalog.select("title", "artist_name", *cols).distinct()


def _on_song(left: DataFrame, right: DataFrame):
    return (left["song"] == right["title"]) & (left["artist"] == right["artist_name"])


def top_songs(log: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played catalog songs, ties broken by song_id.

    A play counts once for each distinct song_id whose catalog record equals
    it in title and artist name.  The title is the song's first record by
    file_path.  Only the top-``n`` ids are joined back for titles.
    """
    plays = filter_plays(distinct_log(log, "page", "song", "artist")).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    index = _match_index(catalog, "song_id")
    per_song = plays.join(index, _on_song(plays, index)).groupBy("song_id").agg(F.sum("n").alias("plays"))
    top = per_song.orderBy(F.col("plays").desc(), F.col("song_id")).limit(n)
    # The top list has at most n rows, so broadcasting it is bounded.
    titled = (catalog.select("song_id", "file_path", "title").join(F.broadcast(top), "song_id")
              .groupBy("song_id", "plays").agg(F.min(F.struct("file_path", "title")).alias("_t")))
    ranked = titled.select(
        F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song_id"))).cast("int").alias("rank"),
        "song_id", F.col("_t.title").alias("title"), F.col("plays").cast("bigint").alias("plays"))
    return ranked


def artist_reach(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog artist: plays, distinct listeners and the paid share."""
    plays = (filter_plays(distinct_log(log, "page", "song", "artist", "userId", "level"))
             .groupBy("song", "artist", int_in_digits("userId").alias("uid"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "paid").alias("paid")))
    index = _match_index(catalog, "artist_id")
    joined = plays.join(index, _on_song(plays, index))
    out = joined.groupBy("artist_id").agg(
        F.sum("n").cast("bigint").alias("plays"), F.countDistinct("uid").alias("listeners"),
        F.sum("paid").cast("bigint").alias("paid_plays"))
    return out.withColumn("paid_share", (F.col("paid_plays") / F.col("plays")).cast("double"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: active and paying users, plays and anonymous rows."""
    rows = distinct_log(log.where(F.col("ts").isNotNull()), "ts", "userId", "level", "page")
    per_user = rows.groupBy(utc_date("ts").alias("day"), int_in_digits("userId").alias("uid")).agg(
        F.max((F.col("level") == "paid").cast("int")).alias("paid"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.count(F.lit(1)).alias("rows"))
    known = F.col("uid").isNotNull()
    return per_user.groupBy("day").agg(
        F.count_if(known).alias("active_users"),
        F.count_if(known & (F.col("paid") == 1)).alias("paid_users"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).cast("bigint").alias("anonymous_rows"))


def hourly_weekday_plays(log: DataFrame) -> DataFrame:
    """Plays per UTC weekday (1 Monday .. 7 Sunday) and hour of day."""
    plays = filter_plays(distinct_log(log.where(F.col("ts").isNotNull()), "page", "ts"))
    clock = utc_wallclock("ts")
    return plays.groupBy((F.weekday(clock) + 1).alias("weekday"), F.hour(clock).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("plays"))


def _distinct_with_file(log: DataFrame) -> DataFrame:
    """What orders de-duplicated records per user, each with the smallest file_path of its copies."""
    columns = ["userId", "ts", "sessionId", "itemInSession", "level"]
    return log.groupBy(*row_digest(LOG_FIELDS), *columns).agg(F.min("file_path").alias("file_path")).select(*columns, "file_path")


def level_transitions(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Every row where a user's level differs from the user's previous row.

    Rows are ordered per user by ts, sessionId, itemInSession, file_path.
    The previous row is found within hourly buckets plus a per-bucket carry,
    so a very active account is spread over many tasks.
    """
    rows = _distinct_with_file(log.where(F.col("ts").isNotNull())) \
        .withColumn("user_id", int_in_digits("userId")).where(F.col("user_id").isNotNull())
    withprev = previous_in_order(rows, ["user_id"], ["ts", "sessionId", "itemInSession", "file_path", "level"],
                                 "level", F.floor(F.col("ts") / bucket_ms), "_prev_level")
    changes = withprev.where(F.col("_prev_level").isNotNull() & (F.col("level") != F.col("_prev_level")))
    return changes.select("user_id", from_epoch_ms("ts").alias("changed_at"),
                          F.col("_prev_level").alias("from_level"), F.col("level").alias("to_level"))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (sessionId, user): time span, rows, plays, distinct songs."""
    rows = distinct_log(log.where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull()),
                        "ts", "sessionId", "userId", "page", "artist", "song")
    is_play = F.col("page") == "NextSong"
    pair = F.when(is_play & F.col("artist").isNotNull() & F.col("song").isNotNull(),
                  F.struct("artist", "song"))
    out = rows.groupBy(F.col("sessionId").alias("session_id"), int_in_digits("userId").alias("user_id")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("rows"),
        F.count_if(is_play).alias("plays"), F.countDistinct(pair).alias("distinct_songs"))
    return out.select(
        "session_id", "user_id", from_epoch_ms("_first").alias("first_ts"), from_epoch_ms("_last").alias("last_ts"),
        "rows", "plays", "distinct_songs",
        ((F.col("_last") - F.col("_first")) / 1000.0).cast("double").alias("duration_seconds"))


def user_listening_profile(log: DataFrame) -> DataFrame:
    """Per user: plays, distinct songs and artists, first and last play, paid
    plays and the most played artist (ties to the smallest name).

    Three successive aggregates (user-artist-song, user-artist, user) replace
    distinct counts and a ranking window.
    """
    plays = filter_plays(distinct_log(log.where(F.col("ts").isNotNull()), "page", "ts", "userId", "artist", "song", "level")) \
        .withColumn("user_id", int_in_digits("userId")).where(F.col("user_id").isNotNull())
    per_song = plays.groupBy("user_id", "artist", "song").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "paid").alias("paid"),
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    per_artist = per_song.groupBy("user_id", "artist").agg(
        F.sum("n").alias("n"), F.sum("paid").alias("paid"), F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.count_if(F.col("artist").isNotNull() & F.col("song").isNotNull()).alias("songs"))
    has_artist = F.col("artist").isNotNull()
    per_user = per_artist.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("plays"), F.sum("songs").cast("bigint").alias("distinct_songs"),
        F.count_if(has_artist).alias("distinct_artists"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.sum("paid").cast("bigint").alias("paid_plays"),
        F.min(F.when(has_artist, F.struct((-F.col("n")).alias("neg"), F.col("artist").alias("a")))).alias("_top"))
    return per_user.select("user_id", "plays", "distinct_songs", "distinct_artists",
                           from_epoch_ms("first").alias("first_play"), from_epoch_ms("last").alias("last_play"),
                           "paid_plays", F.col("_top.a").alias("top_artist"))


def unmatched_plays_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with no exact catalog match, per (song, artist), flagging near
    misses that match after trimming blanks and ignoring case."""
    plays = filter_plays(distinct_log(log, "page", "song", "artist")).groupBy("song", "artist") \
        .agg(F.count(F.lit(1)).alias("plays"))
    exact = _match_index(catalog)
    missing = plays.join(exact, _on_song(plays, exact), "left_anti")

    def norm(c):
        return F.lower(F.trim(F.col(c)))

    near = catalog.select(norm("title").alias("_t"), norm("artist_name").alias("_a")).distinct() \
        .withColumn("_hit", F.lit(True))
    flagged = missing.join(near, (norm("song") == near["_t"]) & (norm("artist") == near["_a"]), "left")
    return flagged.select("song", "artist", F.col("plays").cast("bigint").alias("plays"),
                          F.coalesce("_hit", F.lit(False)).alias("near_match"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose records disagree: versions, files and titles."""
    out = catalog.groupBy("song_id").agg(
        F.countDistinct(F.struct(*CATALOG_FIELDS)).alias("versions"),
        F.countDistinct("file_path").alias("files"), F.countDistinct("title").alias("titles"))
    return out.where(F.col("versions") > 1)


def last_play_per_user(log: DataFrame) -> DataFrame:
    """Each user's latest play time and number of plays (repeats included)."""
    plays = filter_plays(log).where(F.col("ts").isNotNull()) \
        .withColumn("user_id", int_in_digits_padded("userId")).where(F.col("user_id").isNotNull())
    out = plays.groupBy("user_id").agg(F.max("ts").alias("_last"), F.count(F.lit(1)).alias("plays"))
    return out.select("user_id", from_epoch_ms("_last").alias("last_play"), "plays")


# ---------------------------------------------------------------- runners over a table root

def _log(spark, root):
    return read_table(spark, root, "listen_log")


def _catalog(spark, root):
    return read_table(spark, root, "song_catalog")


def run_top_songs(spark, root):
    return top_songs(_log(spark, root), _catalog(spark, root))


def run_artist_reach(spark, root):
    return artist_reach(_log(spark, root), _catalog(spark, root))


def run_daily_active_users(spark, root):
    return daily_active_users(_log(spark, root))


def run_hourly_weekday_plays(spark, root):
    return hourly_weekday_plays(_log(spark, root))


def run_level_transitions(spark, root):
    return level_transitions(_log(spark, root))


def run_session_summary(spark, root):
    return session_summary(_log(spark, root))


def run_user_listening_profile(spark, root):
    return user_listening_profile(_log(spark, root))


def run_unmatched_plays_report(spark, root):
    return unmatched_plays_report(_log(spark, root), _catalog(spark, root))


def run_catalog_conflicts(spark, root):
    return catalog_conflicts(_catalog(spark, root))


def run_last_play_per_user(spark, root):
    return last_play_per_user(_log(spark, root))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)
# Each constant states in plain SQL what the report of the same name returns,
# over views named after the raw tables.

_LOG_COLS = ", ".join(LOG_FIELDS)
_DIGITS_INT = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"
_PADDED_INT = ("CASE WHEN regexp_full_match(userId, '[ \\t]*[0-9]+[ \\t]*') "
               "THEN TRY_CAST(trim(userId, ' \t') AS INTEGER) END")
_TS = "make_timestamp(ts * 1000)"

TOP_SONGS_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong'),
idx AS (SELECT DISTINCT title, artist_name, song_id FROM song_catalog),
p AS (SELECT idx.song_id, count(*) AS plays FROM d JOIN idx ON d.song = idx.title AND d.artist = idx.artist_name
      GROUP BY idx.song_id),
t AS (SELECT song_id, title FROM (SELECT song_id, title,
        row_number() OVER (PARTITION BY song_id ORDER BY file_path, title) AS rn FROM song_catalog) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY p.plays DESC, p.song_id) AS INTEGER) AS rank, p.song_id, t.title,
       CAST(p.plays AS BIGINT) AS plays
FROM p JOIN t ON p.song_id = t.song_id ORDER BY p.plays DESC, p.song_id LIMIT 10
"""

ARTIST_REACH_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong'),
idx AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog)
SELECT idx.artist_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT {_DIGITS_INT}) AS BIGINT) AS listeners,
       CAST(count(*) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_plays,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM d JOIN idx ON d.song = idx.title AND d.artist = idx.artist_name GROUP BY idx.artist_id
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE ts IS NOT NULL),
u AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, {_DIGITS_INT} AS uid, level, page FROM d)
SELECT day, CAST(count(DISTINCT uid) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN level = 'paid' THEN uid END) AS BIGINT) AS paid_users,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE uid IS NULL) AS BIGINT) AS anonymous_rows
FROM u GROUP BY day
"""

HOURLY_WEEKDAY_PLAYS_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT CAST(isodow({_TS}) AS INTEGER) AS weekday, CAST(hour({_TS}) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS plays
FROM d GROUP BY ALL
"""

LEVEL_TRANSITIONS_SQL = f"""
WITH d AS (SELECT {_LOG_COLS}, min(file_path) AS file_path FROM listen_log WHERE ts IS NOT NULL GROUP BY ALL),
u AS (SELECT {_DIGITS_INT} AS user_id, ts, level,
        lag(level) OVER (PARTITION BY {_DIGITS_INT} ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST,
                         file_path, level NULLS FIRST) AS prev
      FROM d WHERE {_DIGITS_INT} IS NOT NULL)
SELECT user_id, {_TS} AS changed_at, prev AS from_level, level AS to_level FROM u
WHERE prev IS NOT NULL AND level <> prev
"""

SESSION_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE ts IS NOT NULL AND sessionId IS NOT NULL)
SELECT sessionId AS session_id, {_DIGITS_INT} AS user_id, make_timestamp(min(ts) * 1000) AS first_ts,
       make_timestamp(max(ts) * 1000) AS last_ts, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                                THEN (artist, song) END) AS BIGINT) AS distinct_songs,
       CAST(max(ts) - min(ts) AS DOUBLE) / 1000.0 AS duration_seconds
FROM d GROUP BY 1, 2
"""

USER_LISTENING_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
p AS (SELECT {_DIGITS_INT} AS user_id, * FROM d WHERE {_DIGITS_INT} IS NOT NULL),
a AS (SELECT user_id, artist, count(*) AS n FROM p WHERE artist IS NOT NULL GROUP BY ALL),
top AS (SELECT user_id, artist FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, artist) AS rn
        FROM a) WHERE rn = 1)
SELECT p.user_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN p.artist IS NOT NULL AND song IS NOT NULL THEN (p.artist, song) END) AS BIGINT)
         AS distinct_songs,
       CAST(count(DISTINCT p.artist) AS BIGINT) AS distinct_artists,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play,
       CAST(count(*) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_plays, any_value(top.artist) AS top_artist
FROM p LEFT JOIN top ON p.user_id = top.user_id GROUP BY p.user_id
"""

UNMATCHED_PLAYS_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong'),
m AS (SELECT song, artist, count(*) AS plays FROM d
      WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = d.song AND c.artist_name = d.artist)
      GROUP BY ALL)
SELECT song, artist, CAST(plays AS BIGINT) AS plays,
       EXISTS (SELECT 1 FROM song_catalog c WHERE lower(trim(c.title)) = lower(trim(m.song))
               AND lower(trim(c.artist_name)) = lower(trim(m.artist))) AS near_match
FROM m
"""

CATALOG_CONFLICTS_SQL = """
WITH v AS (SELECT song_id, count(*) AS versions FROM (SELECT DISTINCT num_songs, artist_id, artist_latitude,
             artist_longitude, artist_location, artist_name, song_id, title, duration, year FROM song_catalog)
           GROUP BY song_id)
SELECT c.song_id, CAST(any_value(v.versions) AS BIGINT) AS versions,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files, CAST(count(DISTINCT title) AS BIGINT) AS titles
FROM song_catalog c JOIN v ON c.song_id = v.song_id WHERE v.versions > 1 GROUP BY c.song_id
"""

LAST_PLAY_PER_USER_SQL = f"""
SELECT {_PADDED_INT} AS user_id, make_timestamp(max(ts) * 1000) AS last_play, CAST(count(*) AS BIGINT) AS plays
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND {_PADDED_INT} IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- approximate reports

def approx_distinct_listeners_per_song(log: DataFrame, catalog: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact plays and estimated distinct listeners per catalog song.

    Listeners are summarised per (song, artist) as mergeable HLL sketches
    before the catalog join, so the join and the final union see one small
    sketch per key however many plays a song has.  ``lg_config_k`` = 14 gives
    a relative standard error near 0.8%; small counts are exact.
    """
    plays = filter_plays(distinct_log(log, "page", "song", "artist", "userId")).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg(int_in_digits("userId"), lg_config_k).alias("sketch"))
    index = _match_index(catalog, "song_id")
    joined = plays.join(index, _on_song(plays, index))
    out = joined.groupBy("song_id").agg(F.sum("n").cast("bigint").alias("plays"),
                                        F.hll_union_agg("sketch", True).alias("_u"))
    return out.select("song_id", "plays", F.hll_sketch_estimate("_u").cast("double").alias("listeners"))


def approx_session_length_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of plays per listening session (sessions as in
    :func:`session_summary`, those with a play); rank error about
    ``1/accuracy`` of the number of sessions."""
    rows = distinct_log(log.where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull()), "sessionId", "userId", "page")
    sessions = rows.groupBy("sessionId", int_in_digits("userId").alias("uid")).agg(
        F.count_if(F.col("page") == "NextSong").alias("plays")).where(F.col("plays") > 0)
    qs = list(quantiles)
    summary = sessions.agg(F.count(F.lit(1)).alias("sessions"),
                           F.percentile_approx("plays", qs, accuracy).alias("_v"))
    entries = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return summary.select("sessions", F.explode(entries).alias("_e")).select(
        F.col("_e.q").alias("quantile"), "sessions", F.col("_e.v").cast("bigint").alias("value"))


def run_approx_distinct_listeners_per_song(spark, root):
    return approx_distinct_listeners_per_song(_log(spark, root), _catalog(spark, root))


def run_approx_session_length_quantiles(spark, root):
    return approx_session_length_quantiles(_log(spark, root))


# ---------------------------------------------------------------- added reports

def monthly_top_songs(log: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played catalog songs of each UTC calendar month.

    Plays and matching as in :func:`top_songs`.  Plays are counted per
    (month, song, artist) before the catalog join; the ranking window then
    runs per month over one row per song.
    """
    clock = utc_wallclock("ts")
    plays = (filter_plays(distinct_log(log.where(F.col("ts").isNotNull()), "page", "ts", "song", "artist"))
             .groupBy(F.date_trunc("month", clock).cast("date").alias("month"), "song", "artist")
             .agg(F.count(F.lit(1)).alias("n")))
    index = _match_index(catalog, "song_id")
    per_song = plays.join(index, _on_song(plays, index)).groupBy("month", "song_id").agg(
        F.sum("n").cast("bigint").alias("plays"))
    ranked = per_song.withColumn(
        "rank", F.row_number().over(Window.partitionBy("month").orderBy(F.col("plays").desc(), "song_id")))
    return ranked.where(F.col("rank") <= n).select("month", F.col("rank").cast("int"), "song_id", "plays")


def run_monthly_top_songs(spark, root):
    return monthly_top_songs(_log(spark, root), _catalog(spark, root))


MONTHLY_TOP_SONGS_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
idx AS (SELECT DISTINCT title, artist_name, song_id FROM song_catalog),
p AS (SELECT CAST(date_trunc('month', {_TS}) AS DATE) AS month, idx.song_id, count(*) AS plays
      FROM d JOIN idx ON d.song = idx.title AND d.artist = idx.artist_name GROUP BY ALL)
SELECT month, rank, song_id, plays FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, song_id) AS INTEGER) AS rank,
         song_id, CAST(plays AS BIGINT) AS plays FROM p) WHERE rank <= 10
"""
