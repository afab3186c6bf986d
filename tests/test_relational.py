"""Small relational operators, time parts and lookups on hand-made rows."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.ids import int_in_digits, int_in_digits_padded, lenient_int
from starloom.functions.timeparts import calendar_parts, format_seconds, from_epoch_ms, sas_date, utc_wallclock
from starloom.operators.relational import (conform, distinct_columns, distinct_records, key_lookup, latest_per_key, lookup_first,
                                           match_inner, match_left, max_per_key, ordered_partition, preview,
                                           row_count, select_positions, select_rename, sort_composite, sort_rows)
from starloom.plans import keyed, listening
from starloom.schemas import LOG_SCHEMA
from starloom.sources.sinks import sql_over_views


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "a b", 2.0)], "`x-1` int, `y z` string, w double")
    assert select_rename(df, {"x": "x-1", "y": "y z"}).columns == ["x", "y"]
    assert select_positions(df, [2, 0], ["w2", "x2"]).first().asDict() == {"w2": 2.0, "x2": 1}


def test_conform_lenient_and_empty(spark):
    df = spark.createDataFrame([("1", "2.5", ""), ("x", "", "7")], "a string, b string, c string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.StringType())])
    assert [tuple(r) for r in conform(df, schema).collect()] == [(1, 2.5, ""), (None, None, "7")]


def test_id_parsing(spark):
    df = spark.createDataFrame([(" 12 ",), ("12",), ("",), ("1.0",), ("x",), ("99999999999",)], "s string")
    rows = df.select(int_in_digits("s").alias("a"), int_in_digits_padded("s").alias("b"),
                     lenient_int("s").alias("c")).collect()
    assert [tuple(r) for r in rows] == [(None, 12, 12), (12, 12, 12), (None, None, None), (None, None, 1),
                                        (None, None, None), (None, None, None)]


def test_time_parts_are_utc_whatever_the_session_zone(spark):
    ts = int(datetime.datetime(2018, 12, 31, 23, 59, 59, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ts,)], "ts long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(*calendar_parts(utc_wallclock("ts"), "sunday0")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (23, 31, 1, 12, 2018, 1)
    assert df.select(format_seconds(from_epoch_ms("ts"), 12)).first()[0] == "2018-12-31 11:59:59"


def test_sas_date(spark):
    df = spark.createDataFrame([(20545.0,), (None,), (float("nan"),)], "d double")
    assert [r[0] for r in df.select(sas_date("d")).collect()] == [datetime.date(2016, 4, 1), None, None]


def test_joins_and_lookups(spark):
    events = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, e int")
    cat = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "n")], "k2 string, v string")
    assert match_inner(events, cat, [("k", "k2")]).count() == 4
    assert match_left(events, cat, [("k", "k2")]).count() == 6
    first = lookup_first(events, cat, [("k", "k2")], pick=["v"])
    assert sorted((r.e, r.v) for r in first.collect()) == [(1, "x"), (2, None), (3, None), (4, "x")]


def test_latest_per_key_keeps_ties_and_filters_max_side(spark):
    df = spark.createDataFrame([(1, 5, "p"), (1, 5, "h"), (1, 9, "h"), (2, 1, "h"), (None, 3, "p")],
                               "u int, ts int, page string")
    out = latest_per_key(df.where("u IS NOT NULL"), ["u"], "ts", where=F.col("page") == "p")
    assert sorted((r.u, r.ts, r.page) for r in out.collect()) == [(1, 5, "h"), (1, 5, "p")]


def test_aggregates_and_sorts(spark):
    df = spark.createDataFrame([("10", 2), ("2", 1), ("10", 3)], "u string, s int")
    assert distinct_columns(df, ["u"]).count() == 2
    assert {r.u: r.s for r in max_per_key(df, ["u"], "s").collect()} == {"10": 3, "2": 1}
    assert row_count(df).first().row_count == 3
    assert [r.s for r in sort_rows(df, "s", descending=True).collect()] == [3, 2, 1]
    assert [r.u for r in sort_composite(df, ["u", "s"]).collect()] == ["10", "10", "2"]
    assert [r.s for r in preview(df, 2, order=["s"]).collect()] == [1, 2]
    assert [r.position for r in ordered_partition(df, ["s"], ["s"], u="10").collect()] == [1, 2]
    assert key_lookup(df, ["s"], u="2").collect()[0].s == 1
    assert sql_over_views(spark, "SELECT count(*) AS n FROM t WHERE s > 1", t=df).first().n == 2


def test_keyed_lookups(spark):
    # Made-up listeners and songs.
    table = spark.createDataFrame([(7, 1, 3, "A", "s3", "F", "L"), (7, 1, 1, "B", "s1", "F", "L"),
                                   (8, 1, 0, "C", "s0", "G", "M")],
                                  "user_id int, session_id int, item_in_session int, artist string, song string, "
                                  "first_name string, last_name string")
    playlist = keyed.find_session_playlist(table, 7, 1).collect()
    assert [(r.position, r.song) for r in playlist] == [(1, "s1"), (2, "s3")]
    items = table.select("session_id", "item_in_session", "artist", "song", F.lit(1.5).cast("float").alias("length"))
    assert [r.song for r in keyed.find_session_item(items, 1, 0).collect()] == ["s0"]
    listeners = table.select("song", "user_id", "first_name", "last_name")
    assert [r.user_id for r in keyed.find_song_listeners(listeners, "s1").collect()] == [7]


def test_distinct_records_shuffle_only_what_is_wanted(spark):
    rows = [(1, "a", None, 2.0), (1, None, "a", 2.0), (1, "a", None, 2.0), (1, "a", None, float("nan")), (1, "a", None, float("nan")), (1, "a", None, None)]
    df = spark.createDataFrame(rows, "id int, x string, y string, z double")
    assert distinct_records(df, df.columns, "id").collect() == [(1,)] * 4
    log = spark.createDataFrame([], T.StructType([*LOG_SCHEMA.fields, T.StructField("file_path", T.StringType())]))
    for report in (listening.hourly_weekday_plays, listening.daily_active_users, listening.session_summary,
                   listening.user_listening_profile, listening.level_transitions):
        plan = report(log)._jdf.queryExecution().optimizedPlan().toString()
        # Above the projection that takes the digest, the agent is gone.
        assert "userAgent" not in plan.split("xxhash64")[0], report.__name__
