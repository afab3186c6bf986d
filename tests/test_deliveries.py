"""Deliveries: appended one by one, staged through their path files, compared by content."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starloom.plans import deliveries
from starloom.plans.deliveries import append_deliveries, merge_deliveries, plays_by_delivery_day
from starloom.plans.loads import EVENT_JSON_PATHS, stage_mapped_events
from starloom.schemas import LOG_FIELDS, LOG_SCHEMA
from starloom.session import scratch_path

DAY = 86_400_000
# A made-up log record.
PLAY = dict(artist="Ann", auth="Logged In", firstName="F", gender="F", itemInSession=0, lastName="L", length=100.5, level="free",
            location="X", method="PUT", page="NextSong", registration=1.0, sessionId=1, song="One", status=200, ts=1541030400000,
            userAgent="agent", userId="7")


def test_a_stopped_load_goes_on_after_its_last_delivery(spark):
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("file_path", T.StringType())])
    # Every file brings plays of two days, and a repeated one.
    files = [f"log_data/2018/11/2018-11-{n + 1:02}-events.json" for n in range(12)]
    rows = [PLAY | {"ts": PLAY["ts"] + (n - late) * DAY, "file_path": name} for n, name in enumerate(files) for late in (0, 0, 1)]
    log = spark.createDataFrame([*rows, rows[0] | {"page": "Home"}, rows[0] | {"ts": None}], schema)
    out = scratch_path(spark, "plays-table")
    first = append_deliveries(spark, log.where(f"file_path < '{files[5]}'"), out, scratch_path(spark, "deliveries"))
    assert first.read(first.snapshot(), "plays").count() == 15
    store = append_deliveries(spark, log, out, scratch_path(spark, "deliveries"))
    assert store.read(store.snapshot(), "plays").count() == 36
    merge_deliveries(store)
    merge_deliveries(store)
    found = sorted(tuple(x)[1:] for x in plays_by_delivery_day(store).collect())
    assert found == sorted([(1, 1, 1), *[(3, 2, 1)] * 11, (2, 1, 1)])


def test_path_files_alone_say_where_columns_lie(spark, tmp_path):
    nested = {"user": {"level": "paid", "userId": "8"}, **{x: PLAY[x] for x in LOG_FIELDS if x not in ("level", "userId")}}
    paths = {x: f"$.{x}" for x in LOG_FIELDS}
    layouts = {"flat": (dict(reversed(PLAY.items())), paths),
               "nested": (nested, paths | {"level": "$['user']['level']", "userId": "$.user.userId", "artist": "$.user.none"}),
               "exchanged": (PLAY | {"firstName": "first"}, paths | {"firstName": "$.lastName", "lastName": "$.firstName"}),
               "rejected": (PLAY | {"ts": None}, paths)}
    for name, (record, places) in layouts.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text(json.dumps(record) + "\n\n")
        (tmp_path / f"{name}.paths").write_text(json.dumps({"jsonpaths": [places[x] for x in LOG_FIELDS]}, indent=2))
    path_files = {str(tmp_path / x): str(tmp_path / f"{x}.paths") for x in layouts}
    out = scratch_path(spark, "mapped")
    found = {(x.artist, x.firstname, x.lastname, x.level, x.userid) for x in stage_mapped_events(spark, path_files, out).collect()}
    assert found == {("Ann", "F", "L", "free", 7), (None, "F", "L", "paid", 8), ("Ann", "L", "first", "free", 7)}
    assert [x.broken_rules for x in spark.read.parquet(f"{out}/quarantine_events").collect()] == ["not_null:ts"]
    (tmp_path / "short.paths").write_text(json.dumps({"jsonpaths": ["$.artist"]}))
    with pytest.raises(ValueError, match=f"1 paths for {len(EVENT_JSON_PATHS)} columns"):
        stage_mapped_events(spark, {str(tmp_path / "flat"): str(tmp_path / "short.paths")}, out)
