"""Preprocessing, split and scaling jobs against their reference SQL."""

import os

import pytest

from table_checks import compare_with_sql, data_root
from panelkit.plans import model

CASES = [
    ("preprocess_panel", model.PREPROCESS_PANEL_SQL),
    ("panel_period_domain", model.PANEL_PERIOD_DOMAIN_SQL),
    ("time_split_sides", model.TIME_SPLIT_SIDES_SQL),
    ("one_hot_features", model.ONE_HOT_FEATURES_SQL),
    ("design_matrix_columns", model.DESIGN_MATRIX_COLUMNS_SQL),
    ("scaler_statistics", model.SCALER_STATISTICS_SQL),
    ("scaled_features", model.SCALED_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder):
    src = os.path.join(data_root(), folder)
    compare_with_sql(getattr(model, name)(spark, src), sql, src, rel=1e-7, abs_=1e-7)
