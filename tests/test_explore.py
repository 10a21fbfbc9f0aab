"""Exploration tables against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from table_checks import compare_with_sql, data_root
from panelkit.plans import explore

CASES = [
    ("correlation_matrix", explore.CORRELATION_MATRIX_SQL),
    ("trend_fits", explore.TREND_FITS_SQL),
    ("division_trend_fits", explore.DIVISION_TREND_FITS_SQL),
    ("described_relations", explore.DESCRIBED_RELATIONS_SQL),
    ("division_series", explore.DIVISION_SERIES_SQL),
    ("trend_confidence_band", explore.TREND_CONFIDENCE_BAND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder):
    src = os.path.join(data_root(), folder)
    compare_with_sql(getattr(explore, name)(spark, src), sql, src, rel=1e-7, abs_=1e-9)
