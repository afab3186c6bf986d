"""Queries whose ids or values are open: every other column against
equivalent SQL, ids unique; estimates within their stated error."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rows import as_bag
from starloom.plans import listening, music, profiles, travel

TABLES = ["listen_log", "song_catalog", "arrivals", "city_temperatures", "airport_codes", "demographic_csv"]


@pytest.fixture(scope="module")
def tables(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return root, con


@pytest.mark.parametrize("run, sql, id_col", [
    (music.run_fact_plays_warehouse, music.FACT_PLAYS_WAREHOUSE_ROWS_SQL, "songplay_id"),
    (music.run_fact_plays_lake, music.FACT_PLAYS_LAKE_ROWS_SQL, "songplay_id"),
    (travel.run_fact_temperature, travel.FACT_TEMPERATURE_ROWS_SQL, "id"),
    (travel.run_fact_demographic, travel.FACT_DEMOGRAPHIC_ROWS_SQL, "id"),
    (travel.run_fact_airport, travel.FACT_AIRPORT_ROWS_SQL, "id"),
])
def test_rows_match_and_ids_unique(spark, tables, run, sql, id_col):
    root, con = tables
    df = run(spark, root)
    rows = df.collect()
    assert len({r[id_col] for r in rows}) == len(rows) and all(r[id_col] >= 0 for r in rows)
    rest = [c for c in df.columns if c != id_col]
    assert as_bag([[r[c] for c in rest] for r in rows]) == as_bag(con.execute(sql).fetchall())


def test_population_and_statistics_share_fact_ids(spark, tables):
    root, _ = tables
    fact = travel.run_fact_demographic(spark, root).cache()
    pop = travel.dim_population(fact).collect()
    stats = travel.dim_city_statistics(fact).collect()
    by_id = {r.id: r for r in fact.collect()}
    assert len(pop) == len(stats) == len(by_id)
    assert all(by_id[r.id].city == r.city and by_id[r.id].race == r.race for r in pop)
    assert all(by_id[r.id].total_population == r.total_population for r in stats)
    fact.unpersist()


def test_listener_estimates_within_five_percent(spark, tables):
    root, _ = tables
    log, cat = spark.read.parquet(f"{root}/listen_log.parquet"), spark.read.parquet(f"{root}/song_catalog.parquet")
    est = {r.song_id: (r.plays, r.listeners) for r in listening.approx_distinct_listeners_per_song(log, cat).collect()}
    plays = music.distinct_log(log).where("page = 'NextSong'")
    idx = cat.select("title", "artist_name", "song_id").distinct()
    joined = plays.join(idx, (plays.song == idx.title) & (plays.artist == idx.artist_name))
    exact = {r.song_id: (r.p, r.u) for r in joined.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("p"), F.countDistinct(F.when(F.col("userId").rlike("^[0-9]+$"), F.col("userId"))).alias("u")).collect()}
    assert set(est) == set(exact)
    for k, (p, u) in exact.items():
        assert est[k][0] == p and abs(est[k][1] - u) <= 0.05 * u


def test_quantiles_within_rank_bound(spark, tables):
    root, _ = tables
    log = spark.read.parquet(f"{root}/listen_log.parquet")
    got = listening.approx_session_length_quantiles(log).collect()
    rows = music.distinct_log(log.where("ts IS NOT NULL AND sessionId IS NOT NULL"))
    xs = sorted(r.p for r in rows.groupBy("sessionId", F.when(F.col("userId").rlike("^[0-9]+$"), F.col("userId"))).agg(
        F.count_if(F.col("page") == "NextSong").alias("p")).where("p > 0").collect())
    n = len(xs)
    for r in got:
        target = math.ceil(r.quantile * n)
        window = range(max(1, target - int(0.01 * n)), min(n, target + int(0.01 * n)) + 1)
        assert r.sessions == n and any(xs[k - 1] == r.value for k in window)


def test_column_cardinality_within_five_percent(spark, tables):
    root, con = tables
    got = profiles.run_approx_column_cardinality(spark, root).collect()
    assert len(got) == 28
    for r in got:
        c = r.column_name
        cond = f'"{c}" IS NOT NULL' + (f' AND NOT isnan("{c}")' if c in profiles.ARRIVAL_DOUBLES else "")
        non_null, distinct = con.execute(f'SELECT count(*), count(DISTINCT "{c}") FROM arrivals WHERE {cond}').fetchall()[0]
        assert r.non_null == non_null and abs(r.approx_distinct - distinct) <= 0.05 * distinct
