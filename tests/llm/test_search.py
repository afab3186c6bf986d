"""Nearest codes and vectors against comparison with all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import vectors
from starloom.llm.hamming import nearest_codes, sign_code
from starloom.llm.vectors import nearest_vectors


def signed(code):
    return code - (1 << 64) * (code >> 63)


def plain_nearest(rows, query, k, distance):
    own, seek = query
    return sorted((distance(seek, x), n) for n, x in rows if n != own)[:k]


@pytest.mark.parametrize("count", [3, 12, 700])
def test_nearest_codes_are_exact(spark, count):
    pick = random.Random(count)
    hot = pick.getrandbits(64)
    codes = [hot if n % 3 == 0 else hot ^ 1 << pick.randrange(64) if n % 3 == 1 else pick.getrandbits(64) for n in range(count)]
    rows = list(enumerate(codes))
    table = spark.createDataFrame([(n, signed(x), 1) for n, x in rows] + [(count, None, 1), (None, 5, 1)],
                                  "id long, code long, distance int")
    found = nearest_codes(spark, table, table.where("id % 9 = 0"), k=5).collect()
    for n in range(0, count, 9):
        mine = [(x.distance, x.id) for x in sorted(found, key=lambda x: x["rank"]) if x.query_id == n]
        assert mine == plain_nearest(rows, rows[n], 5, lambda a, b: (a ^ b).bit_count())
    assert {x.query_id for x in found} == set(range(0, count, 9))


def test_no_codes(spark):
    none = spark.range(0).select("id", F.lit(0).cast("long").alias("code"))
    assert nearest_codes(spark, none, none).count() == 0


def test_sign_codes(spark):
    rows = [(1, [1.0, -1.0, 0.0, 2.0]), (2, None), (3, [1.0, None]), (4, [0.0] * 63 + [1.0]), (5, [1.0] + [0.0] * 63 + [1.0]), (6, [])]
    found = dict(spark.createDataFrame(rows, "id long, v array<double>").select("id", sign_code(F.col("v"))).collect())
    assert found == {1: 0b1001, 2: None, 3: None, 4: -1 << 63, 5: 0, 6: 0}


def test_recall_of_nearest_vectors(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(spark, rows, rows.where("id % 20 = 0")).toPandas()
    table = rows.toPandas()
    ids, vectors = table["id"].to_numpy(), np.stack(table["vector"]).astype(float)
    hits = 0
    for query in ids[ids % 20 == 0]:
        apart = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(1))
        best = [x for x in np.lexsort((ids, apart)) if ids[x] != query][:10]
        mine = found[found["query_id"] == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11))
        hits += len(set(mine["id"]) & set(ids[best]))
        assert np.allclose(mine["distance"], [apart[ids == x][0] for x in mine["id"]], rtol=1e-12)
    assert hits >= 0.95 * 10 * (ids % 20 == 0).sum()


def test_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_VECTORS", 32)
    points = np.random.default_rng(5).normal(size=(40_000, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = spark.createDataFrame([(n, x.tolist()) for n, x in enumerate(points)], "id long, vector array<double>")
    found = nearest_vectors(spark, rows, rows.where("id < 100")).toPandas()
    best = np.argsort(-points[:100] @ points.T, axis=1)[:, 1:11]
    assert sum(len(set(best[n]) & set(mine["id"])) for n, mine in found.groupby("query_id")) >= 0.9 * 1000


def test_full_answers_from_small_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_VECTORS", 4)
    rows = [(n, [1000.0 * (n // 4), 1.0 + n % 4]) for n in range(64)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    assert {x["count"] for x in nearest_vectors(spark, table, table).groupBy("query_id").count().collect()} == {10}


def test_odd_vectors(spark):
    rows = [(n, [float(n % 3), 1.0]) for n in range(40)] + [(90, None), (91, [0.0, 0.0]), (92, [float("nan"), 1.0]), (93, [None, 1.0]),
                                                            (94, [float("inf"), 1.0]), (95, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>").withColumn("distance", F.lit(0))
    found = nearest_vectors(spark, table, table, k=15).collect()
    assert {x.query_id for x in found} == set(range(40))
    mine = [(x.id, x.distance) for x in sorted(found, key=lambda x: x["rank"]) if x.query_id == 3]
    zeros, ones = [n for n in range(0, 40, 3) if n != 3], [1, 4]
    assert mine == [(n, 0.0) for n in zeros] + [(n, 1.0) for n in ones]
    few = nearest_vectors(spark, table.where("id < 3"), table.where("id = 0")).collect()
    assert [(x.id, x.distance) for x in few] == [(1, 1.0), (2, 2.0)]
    assert nearest_vectors(spark, table.limit(0), table).count() == 0
