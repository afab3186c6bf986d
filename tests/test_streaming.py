"""Streaming jobs on hand-made log files delivered in parts, with a restart
from the checkpoint after each part."""

import datetime
import json
import os
import tempfile
from starloom.streaming import logs

HOUR = 3_600_000


def ms(*args):
    return int(datetime.datetime(*args, tzinfo=datetime.timezone.utc).timestamp() * 1000)


def play(user, ts, level="free", song="S", item=0):
    return {"page": "NextSong", "auth": "Logged In", "level": level, "userId": user, "ts": ts, "song": song,
            "artist": "A", "sessionId": 1, "itemInSession": item}


def _write(root, rel, records):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


# Made-up plays.  Day one has a repeated record; day two's file also carries a
# record of day one filed late.  The fourth file repeats a play of day one and
# brings two ten days late: one joins the first session of user 1, one stands alone.
T0 = ms(2018, 11, 1, 10)
DELIVERIES = [
    ("log_data/2018/11/2018-11-01-events.json",
     [play("1", T0), play("1", T0), play("1", T0 + 10 * 60_000, item=1), play("2", T0 + 2 * HOUR)]),
    ("log_data/2018/11/2018-11-02-events.json",
     [play("1", T0 + 24 * HOUR, level="paid"), play("1", T0 + 20 * 60_000, level="paid", item=2)]),
    ("log_data/2018/11/2018-11-10-events.json", [play("3", T0 + 9 * 24 * HOUR)]),
    ("log_data/2018/11/2018-11-11-events.json",
     [play("1", T0 + 50 * 60_000, level="free", item=3), play("2", T0), play("1", T0), play("3", T0 + 10 * 24 * HOUR)]),
]
START = datetime.datetime(2018, 11, 1, 10)
HOURS = {START: 5, START + datetime.timedelta(hours=2): 1, START + datetime.timedelta(hours=24): 1,
         START + datetime.timedelta(days=9): 1, START + datetime.timedelta(days=10): 1}


def _run(spark, start, deliveries=DELIVERIES, base=None):
    """Deliver the files one by one, restarting the job after each; return the job's folder."""
    base = base or tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    for rel, records in deliveries:
        _write(f"{base}/in", rel, records)
        start(spark, f"{base}/in/log_data/*/*/*.json", f"{base}/table", f"{base}/ckpt").awaitTermination()
    return base


def _hours(spark, base):
    return {r.hour_start.replace(tzinfo=None): r.plays for r in logs.read_plays_per_hour(spark, f"{base}/table").collect()}


def test_hours_count_plays_however_late(spark):
    base = _run(spark, logs.start_plays_per_hour)
    assert _hours(spark, base) == HOURS
    # The job goes on after its result was read.
    _run(spark, logs.start_plays_per_hour, [("log_data/2018/11/2018-11-12-events.json", [play("4", T0 + 1)])], base)
    assert _hours(spark, base) == HOURS | {START: 6}


def test_sessions_join_late_plays(spark):
    base = _run(spark, logs.start_session_windows)
    got = sorted((r.user_id, r.window_start.replace(tzinfo=None) - START, r.plays)
                 for r in logs.read_session_windows(spark, f"{base}/table").collect())
    day, hour = datetime.timedelta(days=1), datetime.timedelta(hours=1)
    # The last play of user 1's first session comes exactly 30 minutes after the one before it.
    assert got == [(1, 0 * day, 4), (1, day, 1), (2, 0 * day, 1), (2, 2 * hour, 1), (3, 9 * day, 1), (3, 10 * day, 1)]
    closed = logs.read_session_windows(spark, f"{base}/table", with_open=False)
    assert sorted(r.plays for r in closed.collect()) == [1, 1, 1, 4]


def test_plays_load_drops_repeats_and_nothing_else(spark):
    base = _run(spark, logs.start_plays_load)
    assert logs.read_plays(spark, f"{base}/table").count() == 9


def test_one_level_per_user_that_never_goes_back(spark):
    base = _run(spark, logs.start_user_levels)
    rows = logs.read_user_levels(spark, f"{base}/table").collect()
    assert sorted((r.user_id, r.level) for r in rows) == [(1, "paid"), (2, "free"), (3, "free")]
    assert len(rows) == logs.read_stored(spark, f"{base}/table", "levels").count() == 3
