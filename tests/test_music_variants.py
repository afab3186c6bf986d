"""A small input on which the upsert, warehouse and lake stars differ."""

import datetime

import pytest

from starloom.plans import keyed, listening, music
from starloom.schemas import CATALOG_SCHEMA, LOG_SCHEMA

UTC = datetime.timezone.utc


def ms(*args):
    return int(datetime.datetime(*args, tzinfo=UTC).timestamp() * 1000)


# Made-up catalog records and log rows for this test.
SONGS = [  # seq, song_id, title, artist_id, artist_name, location, duration, year
    (1, "SA", "Alpha", "AA", "Ann", "Oslo", 200.5, 2001),
    (2, "SA", "Alpha", "AA", "Ann", "Oslo", 200.5, 2001),
    (3, "SB", "Alpha", "AA", "Ann", "Bergen", 180.25, 0),
    (4, "SC", "Beta", "AB", "Bo", None, 99.75, 1999),
    (5, "SD", "Delta", "AB", "Bo", None, 10.0, 1999),
]
LOG = [  # seq, userId, level, page, song, artist, length, ts, sessionId, itemInSession
    (1, "1", "free", "NextSong", "Alpha", "Ann", 200.5, ms(2018, 11, 4, 0, 30, 0, 100_000), 10, 0),
    (2, "1", "paid", "NextSong", "Beta", "Bo", 100.0, ms(2018, 11, 4, 0, 30, 0, 900_000), 10, 1),
    (3, "1", "free", "NextSong", "Gamma", "Cy", 50.0, ms(2018, 11, 4, 13, 0, 0), 10, 1),
    (4, "2", "paid", "NextSong", "Beta", "Bo", 99.75, ms(2018, 12, 31, 23, 59, 59), 20, 0),
    (5, "2", "paid", "NextSong", "Beta", "Bo", 99.75, ms(2018, 12, 31, 23, 59, 59), 20, 0),
    (6, "2", "free", "Home", None, None, None, ms(2018, 12, 31, 23, 59, 59), 20, 1),
    (7, "", "free", "Home", None, None, None, ms(2019, 1, 1), 30, 0),
]
def pad(code):
    return code.ljust(18, "0")


NAMES = {"1": ("Ida", "Lund", "F"), "2": ("Per", "Berg", "M"), "": (None, None, None)}


@pytest.fixture(scope="module")
def catalog(spark):
    # Ids are padded to the 18 characters the warehouse staging requires.
    rows = [(f"song_data/A/A/A/{seq:03d}.json", 1, pad(aid), None, None, loc, name, pad(sid), title, dur, year)
            for seq, sid, title, aid, name, loc, dur, year in SONGS]
    return spark.createDataFrame(rows, "file_path string, " + CATALOG_SCHEMA.simpleString()[7:-1].replace(":", " "))


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for seq, uid, level, page, song, artist, length, ts, sid, item in LOG:
        first, last, gender = NAMES[uid]
        rows.append((f"log_data/2018/11/2018-11-0{1 if seq < 4 else 2}-events.json", artist, "Logged In", first,
                     gender, item, last, length, level, "Oslo, NO", "PUT", page, 1.5e12, sid, song, 200, ts,
                     '"agent"', uid))
    return spark.createDataFrame(rows, "file_path string, " + LOG_SCHEMA.simpleString()[7:-1].replace(":", " "))


def count(df):
    return df.count()


def test_upsert_ids_follow_load_order(log, catalog):
    rows = sorted(music.fact_plays_upsert(log, catalog).collect(), key=lambda r: r.songplay_id)
    starts = [r.start_time for r in rows]
    assert starts == sorted(starts)


def test_start_time_is_24_hour_clock(log):
    row = music.dim_time_upsert(log).where("hour = 13").first()
    assert row.start_time.hour == 13


def test_keyed_tables(spark, log):
    header = ",".join(f for f in LOG_SCHEMA.fieldNames() if f != "userAgent")
    lines = [(f"event_data/f.csv", 0, header)]
    for i, (seq, uid, level, page, song, artist, length, ts, sid, item) in enumerate(LOG, start=1):
        first, last, gender = NAMES[uid]
        fields = [artist, "Logged In", first, gender, item, last, length, level, "Oslo, NO", "PUT", page, 1.5e12,
                  sid, song, 200, ts, uid]
        text = ",".join("" if v is None else (f'"{v}"' if "," in str(v) else str(v)) for v in fields)
        lines.append(("event_data/f.csv", i, text))
    extract = keyed.listening_extract(keyed.event_records(spark.createDataFrame(lines, "file_path string, line_no long, line string")),
                                      keep_order=True)
    assert extract.count() == 5
    assert keyed.session_item(extract).count() == 3
    assert keyed.user_session(extract).count() == 3
    assert keyed.song_listeners(extract).count() == 4
    hit = keyed.session_item(extract).where("session_id = 10 AND item_in_session = 1").collect()
    assert [r.song for r in hit] == ["Gamma"]


def test_top_songs_ranks(log, catalog):
    rows = listening.top_songs(log, catalog).collect()
    assert [(r.rank, r.song_id, r.plays) for r in rows] == [(1, pad("SC"), 2), (2, pad("SA"), 1), (3, pad("SB"), 1)]
