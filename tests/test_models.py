"""Fitted models against closed forms in NumPy, and invariants of the forest."""

import os

import numpy as np
import pytest

from table_checks import data_root
from panelkit.plans import model

FOLDERS = ["sf0.01", "odd"]


def _design_arrays(spark, src, lagged=False):
    """Scaled design matrix, target and split side rebuilt from the long-form job."""
    if lagged:
        design, _ = model._lagged_design(spark, src)
    else:
        _, design = model.design_for_panel(spark, src)
    cols = ["division", "date", "zhvi", "side"] + [f"s{i}" for i in range(len(design.names))]
    rows = design.rows.select(*cols).collect()
    x = np.array([[r[f"s{i}"] for i in range(len(design.names))] for r in rows])
    y = np.array([r["zhvi"] for r in rows])
    train = np.array([r["side"] == "train" for r in rows])
    keys = [(r["date"], r["division"]) for r in rows]
    return design, x, y, train, keys


def _ols(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return coef[0], coef[1:]


def _ridge(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    b = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ b, b


def _check_weights(weights_df, names, b):
    got = {r["feature"]: r["value"] for r in weights_df.collect()}
    assert set(got) == set(names)
    for n, v in zip(names, b):
        assert got[n] == pytest.approx(v, rel=1e-6, abs=1e-6 * max(1.0, np.abs(b).max()))
    ranks = sorted(weights_df.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == list(range(1, len(names) + 1))
    mags = [abs(r["value"]) for r in ranks]
    assert all(m1 >= m2 - 1e-9 for m1, m2 in zip(mags, mags[1:]))


def _check_predictions(pred_df, design, x, y, train, keys, icpt, b):
    expected = {}
    baseline = model.BASELINE_DIVISION_LABEL
    first = sorted({k[1] for k in keys})[0]
    for (d, div), xi, yi, tr in zip(keys, x, y, train):
        if not tr:
            expected[(d, baseline if div == first else div)] = (yi, icpt + xi @ b)
    got = pred_df.collect()
    assert len(got) == len(expected)
    for r in got:
        actual, pred = expected[(r["date"], r["division_name"])]
        assert r["actual_zhvi"] == pytest.approx(actual, rel=1e-12)
        assert r["predicted_zhvi"] == pytest.approx(pred, rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_linear_matches_least_squares(spark, folder):
    src = os.path.join(data_root(), folder)
    design, x, y, train, keys = _design_arrays(spark, src)
    assert np.linalg.matrix_rank(x[train]) == x.shape[1]
    icpt, b = _ols(x[train], y[train])
    _check_weights(model.linear_weights(spark, src), design.names, b)
    _check_predictions(model.linear_predictions(spark, src), design, x, y, train, keys, icpt, b)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ridge_matches_closed_form(spark, folder):
    src = os.path.join(data_root(), folder)
    design, x, y, train, keys = _design_arrays(spark, src)
    icpt, b = _ridge(x[train], y[train], 1.0)
    _check_weights(model.ridge_weights(spark, src), design.names, b)
    _check_predictions(model.ridge_predictions(spark, src), design, x, y, train, keys, icpt, b)


def test_lagged_target_matches_least_squares(spark):
    src = os.path.join(data_root(), "sf0.01")
    design, x, y, train, keys = _design_arrays(spark, src, lagged=True)
    assert design.names[-1] == "zhvi_lag1"
    icpt, b = _ols(x[train], y[train])
    _check_weights(model.lagged_target_weights(spark, src), design.names, b)
    _check_predictions(model.lagged_target_predictions(spark, src), design, x, y, train, keys,
                       icpt, b)


def test_metrics_match_predictions(spark):
    src = os.path.join(data_root(), "sf0.01")
    metrics = {r["model"]: r for r in model.model_metrics(spark, src).collect()}
    assert set(metrics) == {"Linear_Regression", "Ridge_Regression"}
    for name, job in [("Linear_Regression", model.linear_predictions),
                      ("Ridge_Regression", model.ridge_predictions)]:
        rows = job(spark, src).collect()
        a = np.array([r["actual_zhvi"] for r in rows])
        p = np.array([r["predicted_zhvi"] for r in rows])
        e = p - a
        m = metrics[name]
        assert m["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-9)
        assert m["rmse"] == pytest.approx(np.sqrt((e ** 2).mean()), rel=1e-9)
        assert m["r2"] == pytest.approx(1 - (e ** 2).sum() / ((a - a.mean()) ** 2).sum(), rel=1e-9)


def test_forest_stays_in_train_range_and_importances_sum_to_one(spark):
    src = os.path.join(data_root(), "sf0.01")
    _, design = model.design_for_panel(spark, src)
    lo, hi = design.train.agg({"zhvi": "min"}).first()[0], design.train.agg(
        {"zhvi": "max"}).first()[0]
    preds = model.forest_predictions(spark, src).collect()
    assert len(preds) == design.test.count()
    assert all(lo - 1e-6 <= r["predicted_zhvi"] <= hi + 1e-6 for r in preds)
    imp = model.forest_importances(spark, src).collect()
    assert {r["feature"] for r in imp} == set(design.names)
    assert all(r["value"] >= 0 for r in imp)
    assert sum(r["value"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))


def test_train_and_report(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path / "report")
    report = {r["model"]: r for r in model.train_and_report(spark, src, output_dir=out).collect()}
    assert set(report) == {"Linear_Regression", "Ridge_Regression", "Random_Forest"}
    metrics = {r["model"]: r for r in model.model_metrics(spark, src).collect()}
    for name in ["Linear_Regression", "Ridge_Regression"]:
        assert report[name]["mae"] == pytest.approx(metrics[name]["mae"], rel=1e-9)
    # Held-out accuracy: the forest beats predicting the mean of the test months.
    assert report["Random_Forest"]["r2"] > 0
    written = spark.read.option("header", True).csv(f"{out}/predictions")
    assert {r["model"] for r in written.select("model").distinct().collect()} == set(report)
    top = model.top_features(spark, src).collect()
    assert len(top) == 45 and max(r["rank"] for r in top) == 15


def test_train_and_report_fails_on_missing_panel_and_columns(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    with pytest.raises(FileNotFoundError):
        model.train_and_report(spark, src, output_dir=str(tmp_path / "a"),
                               panel_path=str(tmp_path / "absent"))
    bad = str(tmp_path / "bad_panel")
    spark.createDataFrame([("Pacific", "2020-01-01", 1.0)], "division string, date string, zhvi double"
                          ).write.option("header", True).csv(bad)
    with pytest.raises(ValueError, match="hpi"):
        model.train_and_report(spark, src, output_dir=str(tmp_path / "b"), panel_path=bad)
    with pytest.raises(ValueError, match="none of linear, ridge, rf"):
        model.train_and_report(spark, src, output_dir=str(tmp_path / "c"), panel_path=bad,
                               configs=(model.ModelConfig("Lasso", "lasso"),))
