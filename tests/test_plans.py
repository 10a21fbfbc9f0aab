"""Physical plans of the core jobs: JVM-side expressions, pushed filters, partitioned windows."""

import contextlib
import io

import pytest

from panelkit.plans import annual, clean, enrich
from panelkit.sources.survey import member_fields
from panelkit.sources.tables import read_table
from panelkit.sources.files import read_workbooks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [clean.division_home_values, clean.hpi_division_monthly,
                                 annual.acs_features, annual.division_vacancy,
                                 enrich.explore_panel])
def test_core_jobs_run_without_python(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_filters_and_columns_reach_the_scans(spark, sf_dir):
    text = plan_text(clean.division_home_values(spark, sf_dir))
    assert "EqualTo(region_type,msa)" in text
    assert "EqualTo(region_name,United States)" in text
    assert "metro" not in text.split("ReadSchema")[1].split("\n")[0]
    survey = plan_text(annual.acs_features(spark, sf_dir))
    assert "GreaterThan(line_no,0)" in survey
    headers = plan_text(member_fields(read_table(spark, sf_dir, "survey_lines")))
    assert "EqualTo(line_no,0)" in headers
    assert "landed_at" not in "".join(l for l in survey.splitlines() if "ReadSchema" in l)


def test_entity_windows_stay_partitioned(spark, sf_dir):
    text = plan_text(enrich.explore_panel(spark, sf_dir))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_dimension_joins_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in plan_text(clean.metro_divisions(spark, sf_dir))
    assert "BroadcastHashJoin" in plan_text(annual.survey_place_records(spark, sf_dir))


def test_workbooks_are_scanned_without_a_further_python_step(spark, tmp_path):
    text = plan_text(read_workbooks(spark, str(tmp_path)))
    assert "BatchScan panelkit_workbooks" in text and not any(node in text for node in PYTHON_NODES)
