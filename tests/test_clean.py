"""Clean-data jobs against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from table_checks import compare_with_sql, data_root
from panelkit.plans import clean

CASES = [
    ("home_values_long", clean.HOME_VALUES_LONG_SQL),
    ("metro_divisions", clean.METRO_DIVISIONS_SQL),
    ("division_home_values", clean.DIVISION_HOME_VALUES_SQL),
    ("hpi_division_monthly", clean.HPI_DIVISION_MONTHLY_SQL),
    ("hpi_series_labels", clean.HPI_SERIES_LABELS_SQL),
    ("unemployment_monthly", clean.UNEMPLOYMENT_MONTHLY_SQL),
    ("build_base_panel", clean.BUILD_BASE_PANEL_SQL),
    ("panel_duplicate_keys", clean.PANEL_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder):
    src = os.path.join(data_root(), folder)
    compare_with_sql(getattr(clean, name)(spark, src), sql, src)


def test_home_value_headers_follow_file_schema(spark, sf_dir):
    import datetime as dt

    import pyarrow.parquet as pq

    names = pq.read_schema(os.path.join(sf_dir, "home_values.parquet")).names
    rows = clean.home_value_headers(spark, sf_dir).orderBy("position").collect()
    assert [r["raw_name"] for r in rows] == names
    assert [r["position"] for r in rows] == list(range(1, len(names) + 1))
    for r in rows:
        assert r["name"] == r["raw_name"].strip().lower().replace(" ", "_")
        if r["name"].startswith("m_"):
            y, m, _ = (int(p) for p in r["name"][2:].split("_"))
            assert r["month"] == dt.date(y, m, 1)
        else:
            assert r["month"] is None
