"""Forecasts, driver selection and the metro panel."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_root, duck
from panelkit.plans import annual, clean, enrich, forecast, metro, metro_forecast, metro_premium, model


def _month(i):
    return dt.date(2015 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def panel_path(spark, tmp_path_factory):
    """A made-up panel: the next value is this value plus 10 (North) or 20 (South)."""
    rng = np.random.default_rng(5)
    rows = []
    for name, start, step in (("North", 1000.0, 10.0), ("South", 5000.0, 20.0)):
        for i in range(60):
            if (name, i) == ("South", 20):
                continue  # a gap: month 19 has no next month
            rows.append((name, _month(i), start + step * i, *map(float, rng.normal(100, 9, 8))))
    panel = spark.createDataFrame(rows, f"division string, date date, zhvi double, "
                                  + ", ".join(f"{c} double" for c in model.NUMERIC_FEATURES))
    path = str(tmp_path_factory.mktemp("panel") / "panel")
    panel.select(*enrich.PANEL_COLUMNS).coalesce(1).write.option("header", True).csv(path)
    return path


def test_forecast_next_month(spark, panel_path, tmp_path):
    out = str(tmp_path / "out")
    got = {(r.division, r.forecast_month): r for r in
           forecast.forecast_next_month(spark, "unused", out, panel_path).collect()}
    # 60 months; the cut-off is month 48, and month 60 is not yet published.
    assert set(got) == {(d, _month(i)) for d in ("North", "South") for i in range(48, 61)}
    for (division, month), r in got.items():
        i = (month.year - 2015) * 12 + month.month - 1
        want = 1000 + 10 * i if division == "North" else 5000 + 20 * i
        assert r.actual_zhvi == (None if i == 60 else want)
        assert 1010 <= r.forest_zhvi <= 5940
    metrics = spark.read.option("header", True).csv(f"{out}/metrics").collect()
    assert {r.model for r in metrics} == {"linear_zhvi", "ridge_zhvi", "forest_zhvi"}


def test_gap_has_no_actual_value(spark, panel_path):
    rows = forecast.forecast_rows(model.preprocess_panel(spark, "unused", panel_path))
    assert rows.filter("actual_zhvi is null").count() == 3  # the gap and both last months


def _lasso(x, y, penalty):
    """Cyclic coordinate descent on centred data."""
    x, y = x - x.mean(0), y - y.mean()
    b, size = np.zeros(x.shape[1]), (x ** 2).mean(0)
    rest = y.copy()
    for _ in range(200_000):
        before = b.copy()
        for j in np.flatnonzero(size > 0):
            pull = (x[:, j] * rest).mean() + size[j] * b[j]
            new = np.sign(pull) * max(abs(pull) - penalty, 0) / size[j]
            rest -= x[:, j] * (new - b[j])
            b[j] = new
        if np.abs(b - before).max() < 1e-9 * np.abs(b).max():
            break
    return b


def test_lasso_matches_coordinate_descent(spark, panel_path):
    _, design = model.design_for_panel(spark, "unused", panel_path)
    rows = design.train.select("features", "zhvi").collect()
    x, y = np.array([r.features.toArray() for r in rows]), np.array([r.zhvi for r in rows])
    top = np.abs(x.T @ (y - y.mean()) / len(y)).max()
    want = dict(zip(design.names, _lasso(x, y, 0.01 * top)))
    got = forecast.feature_selection_lasso(spark, "unused", panel_path).collect()
    assert len(got) == len(want)
    largest = max(abs(v) for v in want.values())
    for r in got:
        assert r.weight == pytest.approx(want[r.feature], abs=1e-5 * largest)
        assert r.kept == (want[r.feature] != 0)
    assert {r.feature for r in got if r.kept} >= {"division_South", "time_index"}
    assert any(not r.kept for r in got)
    assert not any(r.kept for r in forecast.feature_selection_lasso(
        spark, "unused", panel_path, share=1.0001).collect())


def test_metro_panel_agrees_with_raw_tables(spark):
    src = os.path.join(data_root(), "sf0.001")
    got = metro.metro_month_features(spark, src)
    assert got.groupBy("region_id", "date").count().filter("count > 1").isEmpty()
    assert got.dropna(subset=["hpi", *enrich.FEATURE_COLUMNS]).count() == got.count() > 0
    cells = dict(duck(src).execute(
        "SELECT region_id, m_2019_05_31 FROM home_values h JOIN geo_states g ON h.state_name = g.abbr "
        "WHERE region_type = 'msa'").fetchall())
    month = {r.region_id: r.zhvi for r in got.filter(F.col("date") == "2019-05-01").collect()}
    assert month and month == {k: cells[k] for k in month}
    # Index and unemployment rate equal those of the division panel.
    panel = {(r.division, r.date): r for r in enrich.enrich_panel_df(spark, src).collect()}
    shared = [(r, panel[r.division, r.date]) for r in got.collect() if (r.division, r.date) in panel]
    assert shared
    assert all(a.hpi == pytest.approx(b.hpi) and a.unemployment_rate == b.unemployment_rate for a, b in shared)


def test_jobs_start_from_written_tables(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    whole = enrich.enrich_panel(spark, src, str(tmp_path / "panel"))
    clean.build_base_panel(spark, src, str(tmp_path / "base"))
    annual.division_year_features_df(spark, src).write.option("header", True).csv(str(tmp_path / "annual"))
    again = enrich.enrich_panel(spark, "unused", str(tmp_path / "again"), str(tmp_path / "base"),
                                {c: str(tmp_path / "annual") for c in enrich.FEATURE_COLUMNS})
    assert whole.count() > 0
    a, b = (sorted(map(tuple, df.collect())) for df in (whole.fillna(-1.0), again.fillna(-1.0)))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[2:] == pytest.approx(y[2:], rel=1e-12)


def _scaled_fit(train, test, y, penalty):
    """Predictions of ridge or least squares on standardised columns, solved directly."""
    mean, std = train.mean(0), train.std(0)
    std = np.where(std < 1e-9, 1.0, std)
    x = (train - mean) / std
    rows = np.vstack([x, np.sqrt(penalty) * np.eye(x.shape[1])])
    b = np.linalg.lstsq(rows, np.concatenate([y - y.mean(), np.zeros(x.shape[1])]), rcond=None)[0]
    return y.mean() + (test - mean) / std @ b


def test_metro_forecast_is_ridge_with_an_indicator_per_metro(spark):
    # Made-up metros: 3 begins after the cut-off, 5 has a gap, 7 lacks a measure in one month.
    rng = np.random.default_rng(11)
    rows = [(m, f"Metro {m}", _month(i), 1000.0 * m + 7 * i + float(rng.normal(0, 20)),
             *map(float, rng.normal(50 + m, 5, 8)))
            for m in (2, 3, 5, 7, 9) for i in range(50)
            if not (m == 3 and i < 42) and (m, i) != (5, 17)]
    rows = [(*r[:4], None, *r[5:]) if (r[0], r[2]) == (7, _month(9)) else r for r in rows]
    panel = spark.createDataFrame(rows, "region_id long, region_name string, date date, zhvi double, "
                                  + ", ".join(f"{c} double" for c in model.NUMERIC_FEATURES))
    got = {(r.region_id, r.forecast_month): r for r in metro_forecast.metro_forecast_df(panel).collect()}

    place = {_month(i): i for i in range(60)}
    full = [r for r in rows if None not in r]
    value = {(r[0], place[r[2]]): r[3] for r in full}
    months = sorted({str(r[2].month) for r in full})[1:]
    x = np.array([[*r[3:], place[r[2]], *(str(r[2].month) == m for m in months),
                   *(r[0] == m for m in (3, 5, 7, 9))] for r in full], float)
    ahead = np.array([place[r[2]] + 3 for r in full])
    actual = [value.get((r[0], a)) for r, a in zip(full, ahead)]
    train = np.array([a < 40 and y is not None for a, y in zip(ahead, actual)])
    test = ahead >= 40
    want = _scaled_fit(x[train], x[test], np.array([y for y, t in zip(actual, train) if t]), 1.0)
    keys = [(r[0], _month(a), y) for r, a, y, t in zip(full, ahead, actual, test) if t]
    assert set(got) == {k[:2] for k in keys}
    for (metro_id, month, y), p in zip(keys, want):
        assert got[metro_id, month].actual_zhvi == y
        assert got[metro_id, month].predicted_zhvi == pytest.approx(p, rel=1e-8)


def test_backtest_and_drivers_refit_the_forecast(spark, panel_path):
    pre = model.preprocess_panel(spark, "unused", panel_path)
    data = forecast.forecast_input(pre)
    rows = data.known.orderBy("forecast_month", "division").collect()
    x = np.array([[r[f] for f in data.features] for r in rows])
    y = np.array([r.actual_zhvi for r in rows])
    month = np.array([r.forecast_month for r in rows])

    got = {(r.model, r.forecast_month): r for r in forecast.backtest_df(pre).collect()}
    assert len(got) == 2 * 12
    for m in (_month(48), _month(55)):
        for name, penalty in (("Linear_Regression", 0.0), ("Ridge_Regression", 1.0)):
            error = _scaled_fit(x[month < m], x[month == m], y[month < m], penalty) - y[month == m]
            assert got[name, m].divisions == 2
            assert got[name, m].mae == pytest.approx(np.abs(error).mean(), rel=1e-6, abs=1e-5)

    found = {r.driver: r for r in forecast.home_value_drivers(spark, "unused", panel_path).collect()}
    assert set(found) == {"zhvi", "time_index", "division", "month", *model.NUMERIC_FEATURES}
    past = month < data.cutoff
    for driver in ("division", "hpi"):
        kept = [i for i, d in enumerate(data.drivers) if d != driver]
        error = _scaled_fit(x[past][:, kept], x[~past][:, kept], y[past], 0.0) - y[~past]
        assert found[driver].rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6, abs=1e-5)
    assert sorted(r.rank for r in found.values()) == list(range(1, 13))


def test_metro_premiums_find_made_up_price_levels(spark):
    rng = np.random.default_rng(5)
    level = {10: 0.0, 2: 90_000.0, 7: -60_000.0, 8: 30_000.0}
    rows = [(m, f"Metro {m}", _month(i), float(200_000 + v + 10 * x[0] + 50 * i + rng.normal(0, 100)), *map(float, x))
            for m, v in level.items() for i in range(60) for x in [rng.normal(1000, 200, 8)]]
    panel = spark.createDataFrame(rows, "region_id long, region_name string, date date, zhvi double, "
                                  + ", ".join(f"{c} double" for c in model.NUMERIC_FEATURES))
    got = metro_premium.metro_premiums_df(panel, penalty=1e-6).orderBy("rank").collect()
    assert [(r.region_id, r.months) for r in got] == [(2, 60), (8, 60), (10, 60), (7, 60)]
    mean = sum(level.values()) / 4
    assert all(abs(r.premium - level[r.region_id] + mean) < 500 for r in got)


def test_a_written_metro_panel_is_checked_and_read_alone(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table has been written"):
        metro_forecast.forecast_metro_next_quarter(spark, "", panel_path=str(tmp_path / "none"))
    (tmp_path / "p.csv").write_text("region_id,date,zhvi\n1,2020-01-01,5\n")
    with pytest.raises(ValueError, match="region_name"):
        metro_forecast.forecast_metro_next_quarter(spark, "", panel_path=str(tmp_path))
