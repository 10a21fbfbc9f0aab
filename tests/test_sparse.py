"""Sparse indicators and the iterative fit against NumPy and the dense features."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.features import drop_first_indicators, vocabulary
from panelkit.operators.sparse import fit_indicators, fit_iterative, indicator_names, scaled_weights


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(7)
    rows = [(f"d{i % 9}", str(rng.integers(1, 13)), float(rng.normal(50, 9)), float(rng.normal(2, 1))) for i in range(400)]
    rows = [(d, m, a, b, 3000 * int(d[1]) + 40 * a - 500 * b + 10 * int(m) + float(rng.normal(0, 50)))
            for d, m, a, b in rows]
    return spark.createDataFrame(rows, "division string, month string, a double, b double, y double")


def test_names_and_order_are_those_of_the_columns(spark, panel):
    model = fit_indicators(panel, ["a"], ["division", "month"])
    dense = [i.name for c in ("division", "month") for i in drop_first_indicators(c, vocabulary(panel, c))]
    assert indicator_names(model) == ["a", *dense]
    later = spark.createDataFrame([("d0", "1", 5.0), ("new", None, 6.0), ("d2", "12", 7.0)],
                                  "division string, month string, a double")
    got = [r.features.toArray() for r in model.transform(later).collect()]
    assert [g[0] for g in got] == [5, 6, 7] and [g[1:].sum() for g in got] == [0, 0, 2]
    assert [n for n, v in zip(indicator_names(model), got[2]) if v == 1] == ["division_d2", "month_12"]


@pytest.mark.parametrize("penalty", [0.0, 1.0, 40.0])
def test_weights_equal_the_closed_form(panel, penalty):
    rows = fit_indicators(panel, ["a", "b"], ["division", "month"]).transform(panel)
    model = fit_iterative(rows, "y", penalty)
    x, y = (np.array(v) for v in zip(*[(r.features.toArray(), r.y) for r in rows.collect()]))
    scaled = (x - x.mean(0)) / x.std(0)
    want = np.linalg.solve(scaled.T @ scaled + penalty * np.eye(x.shape[1]), scaled.T @ (y - y.mean()))
    assert np.allclose(scaled_weights(model, rows), want, rtol=1e-4, atol=0.05)
    assert np.allclose([r.prediction for r in model.transform(rows).collect()], scaled @ want + y.mean(), rtol=1e-5)


def test_twenty_thousand_categories_fit(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 20_000).cast("string").alias("place"), (F.col("id") % 7).cast("double").alias("a"),
        ((F.col("id") % 20_000) * 2.0 + (F.col("id") % 7) * 30).alias("y"))
    features = fit_indicators(rows, ["a"], ["place"])
    assert len(indicator_names(features)) == 20_000
    model = fit_iterative(features.transform(rows), "y", 1e-6)
    assert model.coefficients[0] == pytest.approx(30, rel=1e-2)
    worst = model.transform(features.transform(rows)).agg(F.max(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    assert worst < 100


def test_many_categories_are_solved_exactly(spark):
    """Categories that nearly explain the shared feature, where small steps take very long."""
    place, turn = F.col("id") % 5_000, F.floor(F.col("id") / 5_000)
    rows = spark.range(50_000).select(
        place.cast("string").alias("place"), (place * 10.0 + turn).alias("a"),
        (place * 7.0 + (place * 10.0 + turn) * 3 + 40).alias("y"))
    features = fit_indicators(rows, ["a"], ["place"])
    model = fit_iterative(features.transform(rows), "y")
    assert model.coefficients[0] == pytest.approx(3, rel=1e-6)
