"""Plan shape: no Python UDFs or cartesian joins, and scans read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from snowform.plans import archive_analytics as AA
from snowform.plans import archive_jobs as AJ
from snowform.plans import feed_jobs as FJ
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    AJ.user_table_full, AJ.user_table_street, AJ.resolve_location_ids,
    AA.time_of_day_variants, AA.check_primary_key, FJ.flatten_paths, FJ.resume_after_stop,
], ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_join(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text, banned


def test_archive_scan_reads_only_needed_fields(spark):
    text = plan_text(AJ.dim_gender(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("email" not in s and "login" not in s for s in schema)


def test_status_filter_reaches_the_scan(spark):
    text = plan_text(FJ.response_filter(spark, data_dir("sf0.001")))
    assert "EqualTo(status_code,200)" in text
