"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest
import reference as R

from navpulse.plans import jobs

SCALES = ("odd",)


def _dir(scale):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), scale)
    return path


@pytest.fixture(scope="module")
def connections():
    return {s: R.duck(_dir(s)) for s in SCALES if os.path.isdir(_dir(s))}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, connections, name, scale):
    if scale not in connections:
        pytest.skip(f"no {scale} tables")
    raw_dir = _dir(scale)
    got = R.rows_of_spark(getattr(jobs, name)(spark, raw_dir))
    want = R.rows_of_duck(connections[scale], jobs.REFERENCE_SQL[name])
    assert got == want, R.diff(got, want)
