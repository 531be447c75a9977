"""Each query with a plain-SQL statement returns exactly what that SQL returns, on the
scale-0.01 tables and on the small table copy with NULLs and repeated rows."""

from __future__ import annotations

import os

import pytest

from terratitle.plans import jobs
from terratitle.plans.oracles import ORACLE_SQL

from conftest import assert_same_rows, data_root, duck

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_its_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, ORACLE_SQL[name])
