"""Physical plans of every report: no Python evaluation of rows, no
cartesian products or nested-loop joins, and scans that read only the
columns they need."""

import contextlib
import importlib
import inspect
import io
import os

import pytest

MODULES = ["starloom.plans.listening", "starloom.plans.music", "starloom.plans.staging", "starloom.plans.keyed",
           "starloom.plans.travel", "starloom.plans.travel_reports", "starloom.plans.profiles"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _runs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == mod_name and name != "run_drop_sparse_columns":
                out.append(pytest.param(fn, id=name[4:]))
    return out


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("run", _runs())
def test_plan_has_no_slow_operators(spark, data_dir, run):
    plan = _plan(run(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


def test_projection_reaches_the_scan(spark, data_dir):
    from starloom.plans.listening import run_last_play_per_user
    plan = _plan(run_last_play_per_user(spark, os.path.join(data_dir, "sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("artist" not in line and "song" not in line for line in schema)
    assert any("PushedFilters" in line and "NextSong" in line for line in plan.splitlines())
