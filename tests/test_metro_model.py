"""The saved metro model, its accuracy per metro, and the drivers of value and growth."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.moments import overlaps, solve_lasso
from panelkit.operators.panel import blank_code
from panelkit.operators.stats import resampled_band
from panelkit.plans import metro_drivers, metro_forecast, model

SCHEMA = ("region_id long, region_name string, division string, date date, zhvi double, "
          + ", ".join(f"{c} double" for c in model.NUMERIC_FEATURES))


def _month(i):
    return dt.date(2015 + i // 12, i % 12 + 1, 1)


def _rows(metros=(2, 3, 5, 7), months=50, seed=3):
    """Made-up metros; metro 3 begins after the training months."""
    rng = np.random.default_rng(seed)
    return [(m, f"Metro {m}", "East" if m < 5 else "West", _month(i), 1000.0 * m + 7 * i + float(rng.normal(0, 20)),
             *map(float, rng.normal(50 + m, 5, 8))) for m in metros for i in range(months) if m != 3 or i >= 42]


def test_saved_model_scores_each_row_by_itself(spark, tmp_path):
    rows = _rows()
    panel = spark.createDataFrame(rows, SCHEMA)
    data = metro_forecast.metro_rows(panel)
    metro_forecast.save_metro_model(metro_forecast.fit_metro_model(data, data.train), str(tmp_path / "model"))
    saved = metro_forecast.load_metro_model(spark, str(tmp_path / "model"))
    first = {(r.region_id, r.forecast_month): r for r in metro_forecast.scored_months_df(saved, panel).collect()}
    assert set(first) == {(r[0], _month(i + 3)) for r in rows for i in [(r[3].year - 2015) * 12 + r[3].month - 1]
                          if i + 3 >= 40}
    assert {k[0]: r.seen for k, r in first.items()} == {2: True, 3: False, 5: True, 7: True}
    assert {r.trained_until for r in first.values()} == {_month(39)}
    # All train rows' metros and months are those of the whole panel but metro 3, so the
    # forecasts equal those of the model fitted and used in one go.
    both = metro_forecast.metro_forecast_df(panel).collect()
    assert len(both) == len(first)
    assert all(first[r.region_id, r.forecast_month].predicted_zhvi == pytest.approx(r.predicted_zhvi) for r in both)

    # Another metro arrives, one leaves, a value changes: the other forecasts stay as they were.
    later = [r for r in rows if r[0] != 5] + [(1, "New", "West", _month(60), 9e6, *[1.0] * 8)]
    later = [(*r[:4], r[4] * 3, *r[5:]) if (r[0], r[3]) == (2, _month(49)) else r for r in later]
    second = {(r.region_id, r.forecast_month): r
              for r in metro_forecast.scored_months_df(saved, spark.createDataFrame(later, SCHEMA)).collect()}
    assert not second[1, _month(63)].seen
    changed = {k for k in second if k in first and second[k].predicted_zhvi != first[k].predicted_zhvi}
    assert changed == {(2, _month(52))}


def test_accuracy_counts_known_months_only(spark):
    forecasts = spark.createDataFrame(
        [(1, "A", 100.0, 110.0, 107.0), (1, "A", 110.0, 120.0, 124.0), (1, "A", 120.0, None, 1.0),
         (2, "A", 50.0, 50.0, 53.0), (3, "B", 5.0, None, 5.0)],
        "region_id long, region_name string, zhvi double, actual_zhvi double, predicted_zhvi double")
    got = [tuple(r) for r in metro_forecast.forecast_accuracy_df(forecasts).orderBy("region_id").collect()]
    assert got == [(1, "A", 2, 3.5, pytest.approx(12.5 ** 0.5), 10.0, 10.0, True), (2, "A", 1, 3.0, 3.0, 0.0, 0.0, False)]


def test_effects_are_dollars_per_unit(spark):
    rng = np.random.default_rng(8)
    rows = []
    for m in range(6):
        for i in range(48):
            x = rng.normal(100, 10, 8)
            x[1] = x[0] + rng.normal(0, 5)
            value = 50_000 + 30 * x[0] - 4 * x[3] + 12 * i + (900 if m % 2 else 0)
            rows.append((m, f"Metro {m}", "West" if m % 2 else "East", _month(i), float(value), *map(float, x)))
    rows.append((9, "No value", "West", _month(3), None, *[1.0] * 8))
    panel = spark.createDataFrame(rows, SCHEMA)
    got = {r.feature: r for r in metro_drivers.value_effects_df(panel.unionAll(panel)).collect()}
    want = {"hpi": 30, "median_income": -4, "time_index": 12, "division_West": 900}
    assert len(got) == 8 + 1 + 1 + 11
    assert all(r.effect == pytest.approx(want.get(n, 0), abs=1e-6) for n, r in got.items())
    x = np.array([[*r[5:], i % 48, r[2] == "West", *(str(i % 12 + 1) == k for k in sorted(map(str, range(1, 13)))[1:])]
                  for i, r in enumerate(rows[:-1])], float)
    inverse = np.diag(np.linalg.inv(np.corrcoef(x.T)))
    assert got["hpi"].overlap == pytest.approx(inverse[0], rel=1e-6) and inverse[0] > 2
    assert got["time_index"].overlap == pytest.approx(inverse[8], rel=1e-6)


def test_overlap_is_unknown_for_determined_features():
    x = np.random.default_rng(1).normal(size=(50, 3))
    z = np.column_stack([np.ones(50), x, x[:, 0] + x[:, 1], np.full(50, 2.0), x[:, 0]])
    a, b, c, ab, constant = overlaps(z.T @ z)
    assert (a, b, ab, constant) == (None,) * 4 and c == pytest.approx(1, abs=0.3)


def test_penalised_fit_meets_its_optimality_conditions():
    rng = np.random.default_rng(4)
    x = rng.normal(5, 2, (300, 6))
    x[:, 5] = 3.0
    y = 2 * x[:, 0] - x[:, 1] + rng.normal(0, 0.5, 300)
    z = np.column_stack([np.ones(300), x, y])
    b = np.array(solve_lasso(z.T @ z, 0.1))
    s = (x[:, :5] - x[:, :5].mean(0)) / x[:, :5].std(0)
    pull = s.T @ (y - y.mean() - s @ b[:5]) / 300
    penalty = 0.1 * np.abs(s.T @ (y - y.mean()) / 300).max()
    kept = b[:5] != 0
    assert kept[:2].all() and not b[5] and not kept.all()
    assert pull[kept] == pytest.approx(penalty * np.sign(b[:5][kept]), abs=1e-9)
    assert (np.abs(pull[~kept]) <= penalty).all()


def test_growth_follows_its_made_up_driver(spark):
    rng = np.random.default_rng(6)
    rows = []
    for m in (1, 2, 3, 4):
        values = [100_000.0 * m]
        measures = rng.normal(10, 2, (48, 8))
        for i in range(47):
            values.append(float(values[-1] * (1 + 0.001 * measures[max(i - 2, 0), 3])))
        rows += [(m, f"Metro {m}", "West", _month(i), values[i], *map(float, measures[i])) for i in range(48)]
    panel = spark.createDataFrame(rows, SCHEMA)
    got = metro_drivers.growth_drivers_df(panel, share=0.3).orderBy("rank").collect()
    assert len(got) == 1 + 8 + 1 + 11 and {r.refits for r in got} == {10}
    assert (got[0].feature, got[0].kept_in) == ("median_income", 10) and got[0].mean_weight > 0
    scaled = metro_drivers.growth_drivers_df(panel.withColumn("zhvi", F.col("zhvi") * 8), share=0.3).orderBy("rank")
    assert [(r.feature, r.kept_in) for r in scaled.collect()] == [(r.feature, r.kept_in) for r in got]


def test_missing_code_becomes_null(spark):
    df = spark.createDataFrame([(1.0, -666666666.0), (-666666666.0, 2.0)], "a double, b double")
    assert [tuple(r) for r in blank_code(df, ["a", "b"], -666666666.0).collect()] == [(1.0, None), (None, 2.0)]
    assert blank_code(df, ["a"], None) is df


def test_resampled_band_agrees_with_a_numpy_bootstrap(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 40, 400).astype(float)
    y = 1e6 + 3 * x + rng.normal(0, 1 + x / 4)  # the spread grows with x, which the formula band misses
    day = [dt.date(2000, 1, 1) + dt.timedelta(i) for i in range(400)]
    rows = [("pooled", "x", "West", d, float(a), float(b)) for d, a, b in zip(day, x, y)]
    rows += [("flat", "x", "West", d, 1.0, float(i)) for i, d in enumerate(day[:5])]
    rows += [("pooled", "x", "East", day[0], None, 1.0)]
    points = spark.createDataFrame(rows, "fit string, x_name string, division string, date date, x double, y double")
    got = resampled_band(points).collect()
    assert len(got) == 405
    assert all((r.y_hat, r.lower, r.upper) == (None,) * 3 for r in got if r.fit == "flat")
    lines = []
    for _ in range(4000):
        at = rng.integers(0, 400, 400)
        lines.append(np.polyfit(x[at], y[at] - 1e6, 1))
    slope, start = np.array(lines).T
    for r in (r for r in got if r.fit == "pooled"):
        low, high = np.percentile(start + slope * r.x, [2.5, 97.5]) + 1e6
        assert max(abs(r.lower - low), abs(r.upper - high)) < 0.12 * (high - low)
    again = {tuple(r) for r in resampled_band(points.repartition(5)).filter("fit = 'pooled'").select(
        "date", F.round("lower", 4), F.round("upper", 4)).collect()}
    assert again == {(r.date, round(r.lower, 4), round(r.upper, 4)) for r in got if r.fit == "pooled"}
