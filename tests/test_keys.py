"""Keyed writes and surrogate keys against plain Python models."""

import random

from pyspark.sql import functions as F

from starloom.operators.keys import (dense_id, insert_ignore, previous_in_order, upsert_columns, upsert_rows)

SCHEMA = "k int, v string, o long"


def _rows(seed, n=60, keys=7):
    rnd = random.Random(seed)
    return [(rnd.randrange(keys), rnd.choice(["a", "b", None, "c"]), i * 10 + rnd.randrange(3)) for i in range(n)]


def test_insert_ignore_matches_model(spark):
    for seed in range(3):
        stored = [(k, f"s{k}", 0) for k in range(0, 7, 2)]
        batch = _rows(seed)
        model = {k: (v, o) for k, v, o in stored}
        for k, v, o in sorted(batch, key=lambda r: (r[2], r[1] is not None, r[1] or "")):
            model.setdefault(k, (v, o))
        target = spark.createDataFrame(stored, SCHEMA)
        out = insert_ignore(target, spark.createDataFrame(batch, SCHEMA), ["k"], ["o"])
        assert {r.k: (r.v, r.o) for r in out.collect()} == model
        assert out.count() == len(model)


def test_insert_ignore_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", 0)], SCHEMA)
    batch = spark.createDataFrame(_rows(5), SCHEMA)
    once = insert_ignore(target, batch, ["k"], ["o"])
    twice = insert_ignore(once, batch, ["k"], ["o"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_insert_ignore_empty_sides(spark):
    empty = spark.createDataFrame([], SCHEMA)
    batch = spark.createDataFrame([(1, "x", 5), (1, "y", 3)], SCHEMA)
    assert insert_ignore(empty, batch, ["k"], ["o"]).collect()[0].v == "y"
    assert insert_ignore(batch, empty, ["k"], ["o"]).count() == 2


def test_upsert_columns_keeps_first_and_takes_last(spark):
    target = spark.createDataFrame([(1, "Ann", "free", 0)], "k int, name string, level string, o long")
    rows = spark.createDataFrame([(1, "Anna", "paid", 5), (1, "Anne", None, 9), (2, "Bo", "free", 1)],
                                 "k int, name string, level string, o long")
    out = {r.k: (r.name, r.level) for r in upsert_columns(target, rows, ["k"], ["level"], ["o"]).collect()}
    # A changed name is ignored; the last level wins even when it is NULL.
    assert out == {1: ("Ann", None), 2: ("Bo", "free")}


def test_upsert_rows_last_wins(spark):
    for seed in range(3):
        batch = _rows(seed)
        model = {}
        for k, v, o in sorted(batch, key=lambda r: (r[2], r[1] is not None, r[1] or "")):
            model[k] = (v, o)
        target = spark.createDataFrame([], SCHEMA)
        out = upsert_rows(target, spark.createDataFrame(batch, SCHEMA), ["k"], ["o"])
        assert {r.k: (r.v, r.o) for r in out.collect()} == model


def test_two_batches_equal_one(spark):
    batch = _rows(11)
    first, second = batch[:30], batch[30:]
    empty = spark.createDataFrame([], SCHEMA)
    whole = upsert_rows(empty, spark.createDataFrame(batch, SCHEMA), ["k"], ["o"])
    step = upsert_rows(upsert_rows(empty, spark.createDataFrame(first, SCHEMA), ["k"], ["o"]),
                       spark.createDataFrame(second, SCHEMA), ["k"], ["o"])
    assert sorted(whole.collect()) == sorted(step.collect())


def test_dense_id_is_gap_free_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(0, 10_000_000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "ts long, tie int").repartition(7)
    out = dense_id(df, "id", ["ts", "tie"], F.floor(F.col("ts") / 60_000)).collect()
    expected = {(ts, tie): i + 1 for i, (ts, tie) in enumerate(sorted(rows))}
    assert {(r.ts, r.tie): r.id for r in out} == expected


def test_dense_id_same_under_repartitioning(spark):
    rows = [(i * 7 % 1000, i) for i in range(300)]
    a = dense_id(spark.createDataFrame(rows, "ts long, tie int").repartition(3), "id", ["ts", "tie"],
                 F.floor(F.col("ts") / 100))
    b = dense_id(spark.createDataFrame(rows, "ts long, tie int").repartition(11), "id", ["ts", "tie"],
                 F.floor(F.col("ts") / 100))
    assert sorted(a.collect()) == sorted(b.collect())


def test_previous_in_order_across_buckets(spark):
    rnd = random.Random(9)
    rows = [(rnd.randrange(3), t * 1000 + rnd.randrange(999), rnd.choice(["free", "paid"])) for t in range(400)]
    df = spark.createDataFrame(rows, "u int, ts long, level string")
    out = previous_in_order(df, ["u"], ["ts"], "level", F.floor(F.col("ts") / 20_000), "prev").collect()
    model = {}
    last = {}
    for u, ts, level in sorted(rows, key=lambda r: (r[0], r[1])):
        model[(u, ts)] = last.get(u)
        last[u] = level
    assert {(r.u, r.ts): r.prev for r in out} == model


def test_dense_id_spreads_a_large_group_of_copies(spark):
    copies = [(5, 0)] * 2500 + [(1, 1), (9, 2)]
    df = spark.createDataFrame(copies, "ts long, tie int")
    out = dense_id(df, "id", ["ts", "tie"], F.floor(F.col("ts") / 100), start=10, chunk=1000)
    rows = out.collect()
    assert sorted(r.id for r in rows) == list(range(10, 10 + len(copies)))
    assert {r.id for r in rows if r.ts == 1} == {10} and {r.id for r in rows if r.ts == 9} == {2511}
