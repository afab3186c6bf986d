"""Planted faults are counted exactly; loads behave on reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starloom.functions.timeparts import utc_date
from starloom.plans import incremental, travel_loads
from pyspark.sql import types as T


def _log(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "listen_log.parquet"))


def test_backfill_is_idempotent_and_piecewise(spark, data_dir):
    log = _log(spark, data_dir)
    whole = tempfile.mkdtemp(prefix="run-bf-", dir="/tmp") + "/t"
    pieces = tempfile.mkdtemp(prefix="run-bf-", dir="/tmp") + "/t"
    incremental.backfill_plays(log, whole, "2018-11-01", "2019-02-05")
    incremental.backfill_plays(log, whole, "2018-11-01", "2019-02-05")
    incremental.backfill_plays(log, pieces, "2018-12-16", "2019-02-05")
    incremental.backfill_plays(log, pieces, "2018-11-01", "2018-12-15")
    incremental.backfill_plays(log, pieces, "2018-12-01", "2018-12-20")
    a = incremental.plays_per_day(spark, whole).collect()
    b = incremental.plays_per_day(spark, pieces).collect()
    assert sorted(a) == sorted(b)
    assert sum(r.plays for r in a) == log.where("page = 'NextSong' AND ts IS NOT NULL").count()


def test_users_merge_equals_full_load_for_any_split(spark, data_dir):
    from starloom.plans.music import dim_users_upsert
    log = _log(spark, data_dir)
    full = sorted((r.user_id, r.first_name, r.last_name, r.gender, r.level) for r in dim_users_upsert(log).collect())
    for split in ("2018-11-15", "2019-01-20"):
        out = tempfile.mkdtemp(prefix="run-um-", dir="/tmp")
        merged = incremental.merge_users_at(spark, log, split, out)
        assert sorted(tuple(r)[:5] for r in merged.collect()) == full
        again = incremental.users_view(incremental.merge_user_state(
            spark.read.parquet(out + "/users_state_batch2"), log.where(incremental.file_date() > F.lit(split))))
        assert sorted(again.collect()) == sorted(merged.collect())


def test_backfill_replaces_days_that_lost_their_rows(spark, data_dir):
    log = _log(spark, data_dir)
    path = tempfile.mkdtemp(prefix="run-bf-", dir="/tmp") + "/t"
    incremental.backfill_plays(log, path, "2018-11-01", "2019-02-05")
    before = {r.day: r.plays for r in incremental.plays_per_day(spark, path).collect()}
    gone = sorted(before)[1]
    # Reload the range from a log in which one day's records were removed.
    without = log.where((utc_date("ts") != F.lit(gone)) | F.col("ts").isNull())
    incremental.backfill_plays(without, path, "2018-11-01", "2019-02-05")
    after = {r.day: r.plays for r in incremental.plays_per_day(spark, path).collect()}
    assert gone not in after and {d: n for d, n in before.items() if d != gone} == after


def test_a_travel_load_that_stops_halfway_changes_nothing(spark, data_dir, monkeypatch):
    tables = {x: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")) for x, name in {
        "arrivals": "arrivals", "temperatures": "city_temperatures", "demographic_lines": "demographic_csv",
        "airports": "airport_codes", "code_text": "code_list_text"}.items()}
    out = tempfile.mkdtemp(prefix="run-travel-", dir="/tmp")
    loaded = sorted(travel_loads.load_travel_model(spark, out=out, **tables).collect())
    places = travel_loads.travel_manifest(spark, out)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(travel_loads.travel, "dim_airline", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        travel_loads.load_travel_model(spark, out=out, **tables | {"arrivals": tables["arrivals"].limit(5)})
    assert travel_loads.travel_manifest(spark, out) == places
    assert sorted((name, spark.read.parquet(path).count()) for name, path in places.items()) == [tuple(x) for x in loaded]
