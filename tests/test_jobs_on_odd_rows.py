"""Every job runs to completion on the small tables full of nulls, repeats and orphan keys."""

from __future__ import annotations

import pytest

from shoplens import cli, jobs


@pytest.mark.parametrize("name", cli.job_names())
def test_job_runs_on_odd_rows(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert result.count() >= 0
    assert len(result.columns) > 0
