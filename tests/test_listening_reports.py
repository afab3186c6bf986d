"""Listening reports on a few records whose results were worked out by hand."""

import datetime

import pytest

from starloom.plans import answers, audience, listening
from starloom.schemas import CATALOG_FIELDS, LOG_FIELDS
from starloom.session import scratch_path

# Thursday 1 November 2018, 10:00 UTC.
T0 = int(datetime.datetime(2018, 11, 1, 10, tzinfo=datetime.timezone.utc).timestamp() * 1000)
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
LOG = ("artist string, auth string, firstName string, gender string, itemInSession int, lastName string, length double, "
       "level string, location string, method string, page string, registration double, sessionId int, song string, "
       "status int, ts long, userAgent string, userId string, file_path string")
CATALOG = ("num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
           "artist_name string, song_id string, title string, duration double, year int, file_path string")


def record(user, ts, song="One", artist="Ann", page="NextSong", level="free", session=1, item=0, file="f1"):
    values = dict.fromkeys(LOG_FIELDS) | {
        "userId": user, "ts": ts, "song": song, "artist": artist, "page": page, "level": level, "sessionId": session,
        "itemInSession": item, "file_path": file}
    return values


# Made-up records.  User 7 goes from free to paid and back; one record repeats in
# another file; a play by user 8 came late in a later file; one listener is unknown.
RECORDS = [
    record("7", T0), record("7", T0, file="f2"), record("7", T0 + 5, song="Two", level="paid", item=1),
    record("7", T0 + HOUR, song="one ", level="paid", item=2), record("7", T0 + HOUR + 1, page="Home", song=None, artist=None, item=3),
    record("8", T0 - 3 * DAY, song="Two", artist="Bob", session=2, file="f9"), record("8", T0 + 8 * DAY, session=1),
    record("", T0 + MINUTE, song=None, artist=None, page="Home", session=3), record("", T0 + 2 * MINUTE, song="Three", artist=None, session=3),
    record(" 8 ", T0 + 9 * DAY, song="nextsong", page="nextsong"), record("7", None, song="Lost", session=None),
]


def song(song_id, title, artist_id="A1", name="Ann", location="X", file="c1"):
    return dict.fromkeys(CATALOG_FIELDS) | {"song_id": song_id, "title": title, "artist_id": artist_id, "artist_name": name,
                                            "artist_location": location, "file_path": file, "year": 0}


SONGS = [
    song("S1", "One"), song("S1", "One", file="c2"), song("S1", "ONE", location="x", file="c3"),
    song("S2", "Two", location=None), song("S3", "Two", "A2", "Bob", ""), song("S4", "Four", "A2", "Bob", "Y"),
    song("S5", "Five", "A2", "Bob", "Z"), song("S6", "Six", "A2", "Bob", "Z"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(RECORDS, LOG), spark.createDataFrame(SONGS, CATALOG)


def at(ms):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def rows(df):
    return sorted((tuple(x.replace(tzinfo=None) if isinstance(x, datetime.datetime) else x for x in r) for r in df.collect()),
                  key=lambda r: [(x is not None, x) for x in r])


def test_artist_reach(tables):
    assert rows(listening.artist_reach(*tables)) == [("A1", 3, 2, 1, 1 / 3), ("A2", 1, 1, 0, 0.0)]


def test_artist_session_reach(tables):
    # Session 1 of user 7 and session 1 of user 8 are two sessions.
    assert rows(audience.artist_session_reach(*tables)) == [("A1", 2), ("A2", 1)]


def test_daily_active_users(tables):
    day = datetime.date
    assert rows(listening.daily_active_users(tables[0])) == [
        (day(2018, 10, 29), 1, 0, 1, 0), (day(2018, 11, 1), 1, 1, 4, 2), (day(2018, 11, 9), 1, 0, 1, 0), (day(2018, 11, 10), 0, 0, 0, 1)]


def test_hourly_weekday_plays(tables):
    assert rows(listening.hourly_weekday_plays(tables[0])) == [(1, 10, 1), (4, 10, 3), (4, 11, 1), (5, 10, 1)]


def test_level_transitions(tables):
    assert rows(listening.level_transitions(tables[0])) == [(7, at(T0 + 5), "free", "paid"), (7, at(T0 + HOUR + 1), "paid", "free")]


def test_session_summary(tables):
    assert rows(listening.session_summary(tables[0])) == [
        (1, None, at(T0 + 9 * DAY), at(T0 + 9 * DAY), 1, 0, 0, 0.0), (1, 7, at(T0), at(T0 + HOUR + 1), 4, 3, 3, 3600.001),
        (1, 8, at(T0 + 8 * DAY), at(T0 + 8 * DAY), 1, 1, 1, 0.0), (2, 8, at(T0 - 3 * DAY), at(T0 - 3 * DAY), 1, 1, 1, 0.0),
        (3, None, at(T0 + MINUTE), at(T0 + 2 * MINUTE), 2, 1, 0, 60.0)]


def test_user_listening_profile(tables):
    assert rows(listening.user_listening_profile(tables[0])) == [
        (7, 3, 3, 1, at(T0), at(T0 + HOUR), 2, "Ann"), (8, 2, 2, 2, at(T0 - 3 * DAY), at(T0 + 8 * DAY), 0, "Ann")]


def test_unmatched_plays_report(tables):
    assert rows(listening.unmatched_plays_report(*tables)) == [
        ("Lost", "Ann", 1, False), ("Three", None, 1, False), ("one ", "Ann", 1, True)]


def test_catalog_conflicts(tables):
    assert rows(listening.catalog_conflicts(tables[1])) == [("S1", 2, 3, 2)]


def test_catalog_location_drift(tables):
    assert rows(audience.catalog_location_drift(tables[1])) == [("A1", "X", 1), ("A1", "x", 1), ("A2", "Y", 1), ("A2", "Z", 2)]


def test_last_play_per_user(tables):
    assert rows(listening.last_play_per_user(tables[0])) == [(7, at(T0 + HOUR), 4), (8, at(T0 + 8 * DAY), 2)]


def test_monthly_top_songs(tables):
    found = [tuple(r.asDict()[x] for x in ("song_id", "plays")) for r in listening.monthly_top_songs(*tables).collect()]
    assert sorted(found) == [("S1", 2), ("S2", 1), ("S3", 1)]


def test_weekly_listener_retention(tables):
    first = datetime.date(2018, 10, 29)
    assert rows(audience.weekly_listener_retention(tables[0])) == [(first, 0, 2, 2, 1.0), (first, 1, 1, 2, 0.5)]


def test_recommended_songs_are_new_to_the_listener(spark, tables):
    log = spark.createDataFrame([record(str(user), T0 + user, f"song {n}", "Ann") for user in range(30) for n in range(user % 7 + 1)], LOG)
    catalog = spark.createDataFrame([song(f"S{n}", f"song {n}") for n in range(9)], CATALOG)
    found = rows(audience.song_recommendations(log, catalog, most=3))
    for user in range(30):
        mine = [x for x in found if x[0] == user]
        unheard = {f"S{n}" for n in range(user % 7 + 1, 7)}
        assert [x[1] for x in mine] == list(range(1, min(3, len(unheard)) + 1)) and {x[2] for x in mine} <= unheard


def test_plays_in_one_order(spark, tables):
    found = answers.ordered_star_export(spark, *tables, scratch_path(spark, "ordered")).collect()
    assert [x.position for x in sorted(found, key=lambda x: x.position)] == list(range(1, len(found) + 1))
    order = [(x.user_id, x.session_id, x.song_id) for x in sorted(found, key=lambda x: x.position)]
    assert order == [(7, 1, "S1"), (7, 1, "S2"), (8, 1, "S1"), (8, 2, "S3")]


def test_history_answers(spark):
    def line(user, session, item, song, name, order):
        return (f"a{song}", song, 1.0, name, "L", user, session, item, "f", order)

    extract = spark.createDataFrame(
        [line(2, 5, 4, "x", "Ann", 0), line(2, 5, 2, "y", "Ann", 1), line(3, 6, 4, "x", "Bo", 2), line(3, 6, 1, None, "Bo", 3),
         line(1, 7, 1, "x", "Cy", 4), line(1, 7, 2, "x", "Cy", 5), line(1, 7, 3, "x", "Cy", 6)],
        "artist string, song string, length float, first_name string, last_name string, user_id int, session_id int, item_in_session int, file_path string, line_no long")
    found = rows(answers.listening_history_answers(spark, extract, scratch_path(spark, "history")))
    assert sorted(found, key=str) == sorted([
        ("session_item", 5, 4, None, "ax", "x", 1.0, None, None),
        ("session_playlist", 5, 2, 2, "ay", "y", None, "Ann", "L"), ("session_playlist", 5, 4, 2, "ax", "x", None, "Ann", "L"),
        ("song_listeners", None, None, 1, None, "x", None, "Cy", "L"), ("song_listeners", None, None, 2, None, "x", None, "Ann", "L"),
        ("song_listeners", None, None, 3, None, "x", None, "Bo", "L")], key=str)
