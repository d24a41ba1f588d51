"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest
from compare import diff, duck

from labelspark.plans import jobs
from labelspark.plans.reference_sql import reference_names, reference_sql
from labelspark.streaming import jobs as stream_jobs


def job(name):
    return getattr(stream_jobs, name, None) if name.startswith("stream_") else getattr(jobs, name)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sf001(spark, sf001, name):
    assert diff(job(name)(spark, sf001), duck(sf001), reference_sql(name)) == ""


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_odd(spark, odd, name):
    assert diff(job(name)(spark, odd), duck(odd), reference_sql(name)) == ""
