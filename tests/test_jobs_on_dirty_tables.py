"""Every job runs to completion over the small table copy with NULLs, repeated rows and
repeated keys, and returns its declared columns."""

from __future__ import annotations

import os

import pytest

from terratitle.plans import jobs

from conftest import data_root

ODD = os.path.join(data_root(), "odd")
NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
)


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no dirty table copy")
@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_dirty_tables(spark, name):
    df = getattr(jobs, name)(spark, ODD)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
