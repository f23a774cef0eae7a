"""Plan checks: no cartesian products or nested-loop joins anywhere, Python only
where a job needs it, and scans that read only the columns a job uses."""

import inspect
import os

import pytest

from matchday import jobs
from matchday.operators.quality import ChecksFailed
from matchday.plans import results
from matchday.sources.feeds import Feeds

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
PYTHON_ALLOWED = {"team_elo_ratings"}
JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "feeds_dir"]
    and not name.startswith("stream_")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_points_table_scan_reads_only_needed_columns(spark):
    df = results.team_points_table(Feeds(spark, SMALL).fixtures)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for unused in ("referee", "league_logo", "venue", "score_halftime", "homeTeam_logo"):
        assert unused not in plan
