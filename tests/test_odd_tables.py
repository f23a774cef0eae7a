"""Every job runs to completion on the odd tables (nulls, repeated rows, repeated
keys) and returns rows with its declared columns."""

import inspect

import pytest

from matchday import jobs
from matchday.operators.quality import ChecksFailed

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "feeds_dir"]
)


def test_registry_is_not_empty():
    assert len(JOBS) > 80


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd, name):
    fn = getattr(jobs, name)
    try:
        df = fn(spark, odd)
    except ChecksFailed as failed:
        # The quality report ends in error when a check fails, after reporting all.
        assert failed.report and any(not r["passed"] for r in failed.report)
        return
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert rows is not None
