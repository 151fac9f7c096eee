"""Each query with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import os
from importlib import resources

import pytest

from tastegrid.plans import data_jobs, jobs, place_jobs, taste_jobs
from tastegrid.streaming import jobs as stream_jobs
from tests.oracle import diff, duck, reference_sql

NAMES = sorted(f.name[:-4] for f in resources.files("tastegrid.plans").joinpath("sql").iterdir()
               if f.name.endswith(".sql"))


def job(name):
    return next(getattr(module, name) for module in (jobs, data_jobs, taste_jobs, place_jobs, stream_jobs) if hasattr(module, name))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con, name):
    assert diff(job(name)(spark, sf001), con, reference_sql(name)) is None
