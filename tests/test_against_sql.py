"""Each job with a DuckDB statement returns the same rows as that statement."""

from collections import Counter

import pytest

from citypicks.plans import cycle, jobs, oracle
from tests import compare

# Distances agree up to rounding only: test_nearest.py compares them.
JOBS = {name: getattr(jobs, name, None) or getattr(cycle, name) for name in oracle.names() if name != "indoor_alternatives"}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, scratch, name, folder):
    root = f"{data_dir}/{folder}"
    fn = JOBS[name]
    kwargs = {"out_root": scratch} if "out_root" in fn.__code__.co_varnames else {}
    got = compare.spark_rows(fn(spark, root, **kwargs))
    want = compare.duckdb_rows(root, oracle.load(name))
    assert Counter(got) == Counter(want), compare.diff(got, want)
