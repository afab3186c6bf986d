"""Streaming jobs over arriving activity-log files.

Each job reads JSON Lines files as they appear, keeps its progress in a
checkpoint, and writes tables readers can query while it runs.  No play is too
late: a record counts in its own hour or session whenever its file arrives.

Every micro-batch first stores the plays it brings that were not stored
before.  Counts, sessions and levels are then brought up to date from those new
plays.  All tables of a job are published together, with the number of the batch,
so a batch that is run again after a stop changes nothing, and readers never see
half of one.  Small files are merged as batches go on, and what they replace is
removed, so the tables keep few files however many batches come.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.ids import int_in_digits
from starloom.functions.timeparts import from_epoch_ms
from starloom.schemas import LOG_FIELDS, LOG_SCHEMA
from starloom.sources.tablestore import ROWS_PER_FILE, Snapshot, StoredTable, TableStore, empty_table

SESSION_GAP_MS = 30 * 60 * 1000
# Records are filed up to three days after their time, in files of a whole day.
# Sessions older than this are written as closed; a later play reopens them.
USUAL_DELAY_MS = 4 * 24 * 60 * 60 * 1000
PLAY_COLUMNS = ["start_time", "user_id", "session_id", "item_in_session", "level", "song", "artist", "length",
                "location", "user_agent"]
# Of a record's digest, enough to tell any number of plays apart.
KEY_BYTES = 16
# Snapshots whose files stay for readers that are still at it.
KEPT_SNAPSHOTS = 20
PLAYS = ("start_time timestamp, user_id int, session_id int, item_in_session int, level string, song string, "
         "artist string, length double, location string, user_agent string, ts long, record_key binary, "
         "day date")
HOURS = "hour_start timestamp, plays long"
SESSIONS = "user_id int, first_ts long, end_ts long, plays long"
CLOSED = f"{SESSIONS}, replaces_all boolean, batch_id long"
LEVELS = "user_id int, ts long, session_id int, item_in_session int, level string"


def log_stream(spark: SparkSession, source_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files matching ``source_glob`` as a stream of records."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(source_glob)


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of a job as of its last batch."""
    store = TableStore(spark, path)
    return store.read(store.snapshot(), name)


def store_new_plays(store: TableStore, snapshot: Snapshot, batch: DataFrame) -> Snapshot:
    """Add the batch's plays that aren't stored yet.

    Records are compared on all their fields, by a digest.  Only the stored days
    that the batch touches are read.  Plays are dealt out once, by day and digest:
    the task that finds the repeats among them also writes what is left.
    """
    record = F.unhex(F.sha2(F.to_json(F.struct(*LOG_FIELDS), {"ignoreNullFields": "false"}), 256)).substr(1, KEY_BYTES)
    plays = batch.where((F.col("page") == "NextSong") & F.col("ts").isNotNull()) \
        .withColumn("day", F.to_date(from_epoch_ms("ts")))
    sizes = {x["day"]: x["count"] for x in plays.groupBy("day").count().collect()}
    # Tables may still hold longer keys.
    before = store.read(snapshot, "plays", [f"day={day}" for day in sizes]) \
        .select(F.col("record_key").substr(1, KEY_BYTES).alias("record_key"), "day", F.lit(True).alias("stored"))
    files = max(sizes.values(), default=0) // ROWS_PER_FILE + 1
    values = F.struct("ts", int_in_digits("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                      F.col("itemInSession").alias("item_in_session"), "level", "song", "artist", "length", "location",
                      F.col("userAgent").alias("user_agent"))
    new = plays.select(record.alias("record_key"), "day", F.lit(False).alias("stored"), values.alias("play")) \
        .unionByName(before, allowMissingColumns=True) \
        .withColumn("file", F.pmod(F.hash("record_key"), F.lit(files))).repartition("day", "file") \
        .groupBy("day", "file", "record_key").agg(F.max("stored").alias("stored"), F.first("play").alias("play")) \
        .where("NOT stored").select("play.*", "record_key", "day").withColumn("start_time", from_epoch_ms("ts"))
    written = store.write("plays", new.select(*PLAY_COLUMNS, "ts", "record_key", "day"), "day")
    return store.add_pieces(snapshot, "plays", snapshot.tables["plays"], written)


def empty_tables(spark: SparkSession, tables: dict[str, tuple[str, str | None]]) -> Snapshot:
    """Tables without rows, each with a schema and the column it is split by; ``bucket`` stands for a keyed one."""
    schemas = {name: spark.createDataFrame([], schema).schema for name, (schema, _) in tables.items()}
    return Snapshot({name: empty_table(schemas[name], keyed=True) if by == "bucket" else StoredTable(schemas[name].json(), by)
                     for name, (_, by) in tables.items()})


def apply_batch(store: TableStore, update: Callable[[TableStore, Snapshot, DataFrame, int], Snapshot], batch: DataFrame,
                batch_id: int, job: str, kept: deque[Snapshot]) -> None:
    """Bring the tables up to date with a batch, unless they are already.

    ``job`` names whose batches are counted; ``kept`` collects the last snapshots.
    """
    before = store.snapshot()
    if batch_id <= int(before.marks.get(job, -1)):
        return
    after = update(store, before, batch, batch_id)
    for name in after.tables:
        after = store.merge_pieces(after, name)
    kept.extend([before, store.publish(replace(after, marks=before.marks | {job: str(batch_id)}))])
    store.remove_replaced(*kept)


def start(records: DataFrame, update: Callable[[TableStore, Snapshot, DataFrame, int], Snapshot],
          tables: dict[str, tuple[str, str | None]], path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``update`` on every micro-batch.

    ``tables`` describes what the job keeps below ``path`` (see
    :func:`empty_tables`); the tables are created empty, so they can be read from
    the start.  ``available_now`` processes the files present and stops (a
    scheduled, restartable run); otherwise the query keeps running on a 10-second
    trigger.
    """
    store, kept = TableStore(records.sparkSession, path), deque(maxlen=KEPT_SNAPSHOTS)
    if not store.snapshot().tables:
        store.publish(empty_tables(records.sparkSession, tables))
    writer = records.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, batch_id: apply_batch(store, update, batch, batch_id, checkpoint, kept))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_plays_load(spark: SparkSession, source_glob: str, table_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct plays added to a table as files arrive; see :func:`read_plays`."""
    def update(store: TableStore, before: Snapshot, batch: DataFrame, batch_id: int) -> Snapshot:
        return store_new_plays(store, before, batch)

    return start(log_stream(spark, source_glob, max_files_per_trigger), update, {"plays": (PLAYS, "day")}, table_path,
                 checkpoint, available_now)


def read_plays(spark: SparkSession, table_path: str) -> DataFrame:
    """The plays table of :func:`start_plays_load`."""
    return read_stored(spark, table_path, "plays").select(*PLAY_COLUMNS)


def start_plays_per_hour(spark: SparkSession, source_glob: str, table_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Plays per UTC hour, up to date after every batch; see :func:`read_plays_per_hour`.

    Each batch writes how many new plays it brought to each hour.
    """
    def update(store: TableStore, before: Snapshot, batch: DataFrame, batch_id: int) -> Snapshot:
        after = store_new_plays(store, before, batch)
        hours = store.added(before, after, "plays").groupBy(F.date_trunc("hour", "start_time").alias("hour_start")) \
            .agg(F.count("*").alias("plays"))
        return store.append(after, "hours", hours)

    return start(log_stream(spark, source_glob, max_files_per_trigger), update,
                 {"plays": (PLAYS, "day"), "hours": (HOURS, None)}, table_path, checkpoint, available_now)


def read_plays_per_hour(spark: SparkSession, table_path: str) -> DataFrame:
    """Plays of every hour so far."""
    return read_stored(spark, table_path, "hours").groupBy("hour_start").agg(F.sum("plays").alias("plays"))


def join_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each user's overlapping sessions (user_id, first_ts, end_ts, plays).

    A play is a session that ends the gap length after it; one that starts just
    when another ends belongs to it.
    """
    before = Window.partitionBy("user_id").orderBy("first_ts", "end_ts").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("user_id").orderBy("first_ts", "end_ts").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce((F.col("first_ts") > F.max("end_ts").over(before)).cast("int"), F.lit(1))
    return pieces.withColumn("opens", opens).withColumn("number", F.sum("opens").over(upto)) \
        .groupBy("user_id", "number") \
        .agg(F.min("first_ts").alias("first_ts"), F.max("end_ts").alias("end_ts"), F.sum("plays").alias("plays")) \
        .drop("number")


def standing_sessions(closed: DataFrame) -> DataFrame:
    """Closed sessions that still stand.

    A row with ``replaces_all`` is no session: it says that its batch wrote all
    of the user's closed sessions again, so earlier rows no longer count.
    """
    replaced = closed.where("replaces_all").groupBy("user_id").agg(F.max("batch_id").alias("since"))
    return closed.where("NOT replaces_all").join(replaced, "user_id", "left") \
        .where("since IS NULL OR batch_id >= since").drop("since")


def start_session_windows(spark: SparkSession, source_glob: str, table_path: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Listening sessions per user, closed after 30 minutes without a play.

    Open sessions are carried from batch to batch.  Once the usual delay of
    records has passed since its end, a session is written as closed, once.  A
    play that comes later still is not lost: all closed sessions of its user
    are merged with it and written again, replacing the earlier rows.
    """
    columns = ["user_id", "first_ts", "end_ts", "plays"]

    def update(store: TableStore, before: Snapshot, batch: DataFrame, batch_id: int) -> Snapshot:
        after = store_new_plays(store, before, batch)
        plays = store.added(before, after, "plays").where("user_id IS NOT NULL") \
            .select("user_id", F.col("ts").alias("first_ts"), (F.col("ts") + SESSION_GAP_MS).alias("end_ts"),
                    F.lit(1).cast("long").alias("plays"))
        carried = store.read(before, "open")
        closed = standing_sessions(store.read(before, "closed"))
        newest = carried.agg(F.max("end_ts")).first()[0]
        horizon = max(x for x in (newest, plays.agg(F.max("end_ts")).first()[0], 0) if x is not None) - USUAL_DELAY_MS
        late = plays.where(F.col("first_ts") <= F.lit((newest or 0) - USUAL_DELAY_MS)).select("user_id").distinct()
        reopened = closed.join(late, "user_id", "left_semi").select(*columns)
        # Kept until both tables are written, so that plays are shuffled and merged once.
        sessions = join_sessions(carried.unionByName(plays).unionByName(reopened)).select(*columns).persist()
        replaced = late.withColumn("replaces_all", F.lit(True))
        done = sessions.where(F.col("end_ts") <= horizon).withColumn("replaces_all", F.lit(False)) \
            .unionByName(replaced, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
        try:
            return store.replace(store.append(after, "closed", done), "open", sessions.where(F.col("end_ts") > horizon))
        finally:
            sessions.unpersist()

    return start(log_stream(spark, source_glob, max_files_per_trigger), update,
                 {"plays": (PLAYS, "day"), "closed": (CLOSED, None), "open": (SESSIONS, None)}, table_path, checkpoint,
                 available_now)


def read_session_windows(spark: SparkSession, table_path: str, with_open: bool = True) -> DataFrame:
    """All sessions so far; without the open ones, only those that usual delays can't change."""
    store = TableStore(spark, table_path)
    snapshot = store.snapshot()
    sessions = standing_sessions(store.read(snapshot, "closed")).drop("replaces_all", "batch_id")
    if with_open:
        sessions = sessions.unionByName(store.read(snapshot, "open"))
    return sessions.select("user_id", from_epoch_ms("first_ts").alias("window_start"),
                           from_epoch_ms("end_ts").alias("window_end"), "plays")


def latest_levels(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per user: the latest by time, session and item."""
    latest = F.max(F.struct("ts", "session_id", "item_in_session", "level")).alias("latest")
    return stored.unionByName(seen).groupBy("user_id").agg(latest).select("user_id", "latest.*")


def start_user_levels(spark: SparkSession, source_glob: str, table_path: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Current level per user, upserted as files arrive; see :func:`read_user_levels`.

    A batch writes the hash buckets of users whose latest record it brings.
    """
    def update(store: TableStore, before: Snapshot, batch: DataFrame, batch_id: int) -> Snapshot:
        seen = batch.select(int_in_digits("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                            F.col("itemInSession").alias("item_in_session"), "level") \
            .where("user_id IS NOT NULL AND ts IS NOT NULL")
        return store.merge_keys(before, "levels", seen, ["user_id"], latest_levels)

    return start(log_stream(spark, source_glob, max_files_per_trigger), update, {"levels": (LEVELS, "bucket")}, table_path,
                 checkpoint, available_now)


def read_user_levels(spark: SparkSession, table_path: str) -> DataFrame:
    """The current level of every user."""
    return read_stored(spark, table_path, "levels").select("user_id", "level", from_epoch_ms("ts").alias("last_seen"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)
# What each stream's table holds once every file has arrived: the same
# results computed in one batch over the whole log.

_LOG_COLS = ", ".join(LOG_FIELDS)
_DIGITS = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"

LOG_STREAM_PLAYS_LOAD_SQL = f"""
SELECT make_timestamp(ts * 1000) AS start_time, {_DIGITS} AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, level, song, artist, length, location, userAgent AS user_agent
FROM (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

PLAYS_PER_HOUR_STREAM_SQL = f"""
SELECT make_timestamp((ts // 3600000) * 3600000000) AS hour_start, CAST(count(*) AS BIGINT) AS plays
FROM (SELECT DISTINCT {_LOG_COLS} FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL) GROUP BY 1
"""

SESSION_WINDOW_STREAM_SQL = f"""
WITH p AS (SELECT {_DIGITS} AS user_id, ts FROM (SELECT DISTINCT {_LOG_COLS} FROM listen_log
           WHERE page = 'NextSong' AND ts IS NOT NULL) WHERE {_DIGITS} IS NOT NULL),
g AS (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= {SESSION_GAP_MS}
             THEN 0 ELSE 1 END AS new_window FROM p),
w AS (SELECT user_id, ts, sum(new_window) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k
      FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000) AS window_start,
       make_timestamp((max(ts) + {SESSION_GAP_MS}) * 1000) AS window_end, CAST(count(*) AS BIGINT) AS plays
FROM w GROUP BY user_id, k
"""

USER_LEVEL_STREAM_SQL = f"""
SELECT user_id, level, make_timestamp(ts * 1000) AS last_seen FROM (
  SELECT {_DIGITS} AS user_id, level, ts, row_number() OVER (PARTITION BY {_DIGITS}
         ORDER BY ts DESC, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC) AS rn
  FROM listen_log WHERE ts IS NOT NULL AND {_DIGITS} IS NOT NULL) WHERE rn = 1
"""
