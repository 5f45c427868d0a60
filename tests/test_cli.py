import os
import uuid

import pytest

from legstats.__main__ import available_jobs, main


def test_lists_jobs():
    names = available_jobs()
    assert "top_carriers" in names and "cleaned_legs" in names and "chart_report" in names


def test_runs_a_job_and_refuses_to_overwrite(spark, sf001, scratch):
    out = os.path.join(scratch, "cli", uuid.uuid4().hex)
    assert main(["top_carriers", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        main(["top_carriers", sf001, out])
