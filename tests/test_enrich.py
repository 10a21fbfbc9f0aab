"""Feature-stage jobs against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from table_checks import compare_with_sql, data_root
from panelkit.plans import enrich

CASES = [
    ("enrich_panel", enrich.ENRICH_PANEL_SQL),
    ("panel_csv_handover", enrich.PANEL_CSV_HANDOVER_SQL),
    ("enrich_dropped_rows", enrich.ENRICH_DROPPED_ROWS_SQL),
    ("division_month_coverage", enrich.DIVISION_MONTH_COVERAGE_SQL),
    ("unmapped_geographies", enrich.UNMAPPED_GEOGRAPHIES_SQL),
    ("explore_panel", enrich.EXPLORE_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder):
    src = os.path.join(data_root(), folder)
    compare_with_sql(getattr(enrich, name)(spark, src), sql, src)
