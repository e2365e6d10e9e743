"""Every job with reference SQL returns the same rows as the SQL, on the
small tables and on the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from creatorlens import jobs, reference
from tests.compare import assert_same
from tests.conftest import duck

SQL = reference.default_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, SQL[name])
