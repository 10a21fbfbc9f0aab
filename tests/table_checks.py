"""Helpers of the panel tests: the data folder, DuckDB views, comparison of row lists."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

TABLES = ["geo_states", "home_values", "workbook_rows", "census_payloads", "survey_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6 - int(math.floor(math.log10(abs(v)))) if v else 0)
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ == "datetime":
        return v.date() if (v.hour, v.minute, v.second) == (0, 0, 0) else v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    """Compare two row lists as multisets, floats within a relative tolerance."""
    a = sorted([tuple(r) for r in actual], key=_sort_key)
    e = sorted([tuple(r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            x, y = _norm_exact(x), _norm_exact(y)
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)


def _norm_exact(v):
    if type(v).__name__ == "datetime" and (v.hour, v.minute, v.second) == (0, 0, 0):
        return v.date()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def compare_with_sql(df, sql: str, source_dir: str, **tol):
    con = duck(source_dir)
    expected = con.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, **tol)
