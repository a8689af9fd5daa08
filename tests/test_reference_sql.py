"""Every job that has reference SQL returns exactly what the SQL returns."""

import importlib

import pytest

from tests.frames import assert_matches_sql, data_dir

MODULES = ["headwise.plans.dashboard", "headwise.plans.network", "headwise.plans.cube",
           "headwise.plans.feed", "headwise.plans.usage", "headwise.plans.service", "headwise.plans.journeys",
           "headwise.streaming.jobs"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.startswith("run_") and hasattr(mod, attr[4:].upper() + "_SQL"):
                out.append(pytest.param(mod, attr[4:], id=attr[4:]))
    return out


@pytest.mark.parametrize("mod,job", _pairs())
@pytest.mark.parametrize("scale", ["odd"])
def test_job_matches_reference_sql(spark, mod, job, scale):
    folder = data_dir(scale)
    df = getattr(mod, "run_" + job)(spark, folder)
    assert_matches_sql(df, folder, getattr(mod, job.upper() + "_SQL"))
