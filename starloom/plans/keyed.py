"""Listening tables keyed for one lookup each, from the daily event CSV files.

The flat extract keeps every record naming an artist, typed.  Each keyed
table then holds one row per key, a later record (by file, then line)
replacing an earlier one, as a keyed store does on a repeated insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.ids import lenient_int
from starloom.operators.csvlines import parse_csv_lines
from starloom.operators.keys import last_per_key
from starloom.operators.relational import filter_nonempty, key_lookup, ordered_partition
from starloom.schemas import EVENT_CSV_SCHEMA
from starloom.sources.tables import read_table

EXTRACT_COLUMNS = ["artist", "first_name", "gender", "item_in_session", "last_name", "length", "level",
                   "location", "session_id", "song", "user_id"]
LOAD_ORDER = ["file_path", "line_no"]


def event_records(event_lines: DataFrame) -> DataFrame:
    """The event CSV lines parsed into records of 17 text columns."""
    return parse_csv_lines(event_lines, EVENT_CSV_SCHEMA)


def listening_extract(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Records naming an artist, with eleven typed columns.

    With ``keep_order`` the load-order columns ``file_path`` and ``line_no``
    are kept for the keyed tables.
    """
    rows = filter_nonempty(records, "artist")
    typed = [
        F.col("artist"), F.col("firstName").alias("first_name"), F.col("gender"),
        lenient_int("itemInSession").alias("item_in_session"), F.col("lastName").alias("last_name"),
        F.col("length").try_cast("double").cast("float").alias("length"), F.col("level"), F.col("location"),
        lenient_int("sessionId").alias("session_id"), F.col("song"), lenient_int("userId").alias("user_id"),
    ]
    extra = [F.col(c) for c in LOAD_ORDER] if keep_order else []
    return rows.select(*typed, *extra)


def _keyed(extract: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    rows = extract
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return last_per_key(rows, keys, LOAD_ORDER, cols).select(*keys, *cols)


def session_item(extract: DataFrame) -> DataFrame:
    """Keyed by (session_id, item_in_session): artist, song and length."""
    return _keyed(extract, ["session_id", "item_in_session"], ["artist", "song", "length"])


def user_session(extract: DataFrame) -> DataFrame:
    """Keyed by (user_id, session_id, item_in_session): the playlist with the
    listener's name."""
    return _keyed(extract, ["user_id", "session_id", "item_in_session"],
                  ["artist", "song", "first_name", "last_name"])


def song_listeners(extract: DataFrame) -> DataFrame:
    """Keyed by (song, user_id): everyone who played a song, once per user id."""
    return _keyed(extract, ["song", "user_id"], ["first_name", "last_name"])


def _extract(spark, root, keep_order=False):
    return listening_extract(event_records(read_table(spark, root, "event_csv")), keep_order=keep_order)


def run_listening_extract(spark, root):
    return _extract(spark, root)


def run_session_item_lookup(spark, root):
    return session_item(_extract(spark, root, keep_order=True))


def run_user_session_playlist(spark, root):
    return user_session(_extract(spark, root, keep_order=True))


def run_song_listeners(spark, root):
    return song_listeners(_extract(spark, root, keep_order=True))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)
# Records are assembled by the parity of quote characters before each line,
# fields split by a quote-aware pattern, and typed as the extract declares.

_RECORDS_SQL = """
l AS (SELECT file_path, line_no, line,
        coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (PARTITION BY file_path ORDER BY line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM event_csv),
s AS (SELECT *, sum(CASE WHEN before % 2 = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY file_path ORDER BY line_no) AS rec
      FROM l),
r AS (SELECT file_path, min(line_no) AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record
      FROM s GROUP BY file_path, rec),
f AS (SELECT file_path, line_no, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
      FROM r WHERE line_no > 0 AND record <> ''),
v AS (SELECT file_path, line_no, list_transform(raw, lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
        WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS c FROM f),
e AS (SELECT file_path, line_no, c[1] AS artist, c[3] AS first_name, c[4] AS gender,
        CASE WHEN TRY_CAST(c[5] AS DOUBLE) = floor(TRY_CAST(c[5] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(c[5] AS DOUBLE) AS INTEGER) END
          AS item_in_session,
        c[6] AS last_name, CAST(TRY_CAST(c[7] AS DOUBLE) AS FLOAT) AS length, c[8] AS level, c[9] AS location,
        CASE WHEN TRY_CAST(c[13] AS DOUBLE) = floor(TRY_CAST(c[13] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(c[13] AS DOUBLE) AS INTEGER) END
          AS session_id,
        c[14] AS song,
        CASE WHEN TRY_CAST(c[17] AS DOUBLE) = floor(TRY_CAST(c[17] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(c[17] AS DOUBLE) AS INTEGER) END
          AS user_id
      FROM v WHERE c[1] <> '')
"""

LISTENING_EXTRACT_SQL = f"""
WITH {_RECORDS_SQL}
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location, session_id, song, user_id
FROM e
"""


def _keyed_sql(keys: list[str], cols: list[str]) -> str:
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
WITH {_RECORDS_SQL}
SELECT {key_list}, {", ".join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY file_path DESC, line_no DESC) AS rn
  FROM e WHERE {not_null}) WHERE rn = 1
"""


SESSION_ITEM_LOOKUP_SQL = _keyed_sql(["session_id", "item_in_session"], ["artist", "song", "length"])
USER_SESSION_PLAYLIST_SQL = _keyed_sql(["user_id", "session_id", "item_in_session"],
                                       ["artist", "song", "first_name", "last_name"])
SONG_LISTENERS_SQL = _keyed_sql(["song", "user_id"], ["first_name", "last_name"])


# ---------------------------------------------------------------- lookups on the keyed tables
# Stored sorted by key, these filters are pushed into the Parquet scan and
# skip row groups whose key range cannot match.

def find_session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """The song played at one position of one session (at most one row)."""
    return key_lookup(table, ["artist", "song", "length"], session_id=session_id, item_in_session=item_in_session)


def find_session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One user's session in item order, with ``position`` from 1."""
    return ordered_partition(table, ["item_in_session", "artist", "song", "first_name", "last_name"],
                             ["item_in_session"], user_id=user_id, session_id=session_id)


def find_song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Everyone who played a song, once per user id."""
    return key_lookup(table, ["user_id", "first_name", "last_name"], song=song)
