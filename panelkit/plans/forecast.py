"""Forecasts of next month's home value, and the selection of its drivers.

Jobs:

* ``forecast_next_month``      three models of the next month's value from this month's measures
* ``forecast_backtest``        the same forecast refitted for every month, with its errors
* ``home_value_drivers``       how much the forecast worsens without each driver
* ``feature_selection_lasso``  the features that an L1-penalised fit keeps
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.features import chronological_cutoff, fit_scaler
from panelkit.operators.models import DEFAULT_MODELS, ForestParams, assemble, fit, ranked, regression_metrics, weights
from panelkit.operators.moments import dot, products, solve
from panelkit.plans.model import (NUMERIC_FEATURES, SPLIT_RATIO, TARGET, WEIGHTS_SCHEMA, Design,
                                  design_for_panel, feature_list, preprocess_panel)
from panelkit.session import checkpointed, run_dir
from panelkit.sources.sinks import write_csv

FORECASTS = dict(zip(("linear_zhvi", "ridge_zhvi", "forest_zhvi"), DEFAULT_MODELS))
# Share of the smallest penalty that drops every feature.
PENALTY_SHARE = 0.01
DRIVERS = [TARGET, *NUMERIC_FEATURES, "time_index", "division", "month"]
WHOLE_MODEL = ""


# ---------------------------------------------------------------- transforms

def forecast_rows(pre: DataFrame) -> DataFrame:
    """Preprocessed rows with a home value, plus ``forecast_month`` and ``actual_zhvi``.

    The month is a calendar month later, not the next row; its value is null where the
    division has no row or no value for it, as for the month not yet published.
    """
    known = pre.filter(F.col(TARGET).isNotNull())
    later = known.select("division", F.col("date").alias("forecast_month"),
                         F.col(TARGET).alias("actual_zhvi"))
    return (known.withColumn("forecast_month", F.add_months("date", 1))
            .join(later, ["division", "forecast_month"], "left"))


@dataclass
class ForecastInput:
    """Rows that each forecast the month after their own.

    ``rows`` holds division, forecast_month, actual_zhvi and the features f0..fN, scaled
    on the train rows; ``drivers`` names what each feature stands for. Train rows have a
    known value and a forecast month before the cut-off.
    """
    cutoff: dt.date
    drivers: list[str]
    rows: DataFrame

    @property
    def features(self) -> list[str]:
        return [f"f{i}" for i in range(len(self.drivers))]

    @property
    def known(self) -> DataFrame:
        return self.rows.filter(F.col("actual_zhvi").isNotNull())

    @property
    def train(self) -> DataFrame:
        return self.known.filter(F.col("forecast_month") < F.lit(self.cutoff))

    def predicted(self, weights: Column) -> Column:
        """The forecast by an array of an intercept and one weight per feature."""
        return dot(F.array(F.lit(1.0), *self.features), weights)


def forecast_input(pre: DataFrame) -> ForecastInput:
    """Features of the preprocessed panel plus this month's home value, scaled."""
    cutoff = chronological_cutoff(pre, SPLIT_RATIO).cutoff
    _, division, month = feature_list(pre)
    plain = NUMERIC_FEATURES + ["time_index"]
    drivers = plain + ["division"] * len(division) + ["month"] * len(month) + [TARGET]
    values = [F.col(c) for c in plain] + [i.expr() for i in division + month] + [F.col(TARGET)]
    raw = ForecastInput(cutoff, drivers, forecast_rows(pre).select(
        "division", "forecast_month", "actual_zhvi",
        *[v.cast("double").alias(f"f{i}") for i, v in enumerate(values)]))
    if raw.train.isEmpty():
        raise ValueError("no month before the cut-off has a known next month")
    scaler = fit_scaler(raw.train, raw.features)
    return ForecastInput(cutoff, drivers, checkpointed(raw.rows.select(
        "division", "forecast_month", "actual_zhvi",
        *[scaler.scaled(n).alias(n) for n in raw.features])))


def forecast_df(pre: DataFrame, forest: ForestParams = ForestParams()) -> DataFrame:
    """(division, forecast_month, actual_zhvi, one column per model) from the cut-off on.

    Models and scaling see only rows whose forecast month lies before the cut-off.
    """
    data = forecast_input(pre)
    train = assemble(data.train, data.features).drop(*data.features)
    out = assemble(data.rows.filter(F.col("forecast_month") >= F.lit(data.cutoff)), data.features)
    for column, config in FORECASTS.items():
        out = fit(train, "actual_zhvi", config, forest).setPredictionCol(column).transform(out)
    return out.select("division", "forecast_month", "actual_zhvi", *FORECASTS)


def driver_errors_df(pre: DataFrame) -> DataFrame:
    """Errors of the least-squares forecast without each driver, worst first.

    All fits come from one pass over the train rows. A driver that gives no feature, as
    with a single division, leaves the forecast as it is.
    """
    data = forecast_input(pre)
    total = products(data.train, [F.lit(1.0), *map(F.col, data.features), F.col("actual_zhvi")])[True]
    fits = [F.struct(F.lit(driver).alias("driver"), F.array(*map(F.lit, solve(
        total, without={i for i, d in enumerate(data.drivers) if d == driver}))).alias("weights"))
        for driver in [WHOLE_MODEL, *DRIVERS]]
    test = data.known.filter(F.col("forecast_month") >= F.lit(data.cutoff))
    scored = test.withColumn("fit", F.explode(F.array(*fits))).select(
        "fit.driver", "actual_zhvi", data.predicted(F.col("fit.weights")).alias("predicted_zhvi"))
    errors = checkpointed(regression_metrics(scored, by=["driver"]))
    whole = errors.filter(F.col("driver") == WHOLE_MODEL).first()
    full = F.lit(whole.rmse if whole else None).cast("double")
    return ranked(errors.filter(F.col("driver") != WHOLE_MODEL), "rmse", "driver").select(
        "driver", "mae", "rmse", full.alias("full_rmse"), (F.col("rmse") > full).alias("improves"), "rank")


def backtest_df(pre: DataFrame) -> DataFrame:
    """(model, forecast_month, divisions, mae, rmse) of models refitted for every month.

    The products of the columns are summed once per month; each month's models are solved
    from the sums of all months before it.
    """
    data = forecast_input(pre)
    monthly = products(data.known, [F.lit(1.0), *map(F.col, data.features), F.col("actual_zhvi")],
                       by="forecast_month")
    earlier, fits = 0.0, []
    for month in sorted(monthly):
        if month >= data.cutoff:
            fits += [(m.name, month, solve(earlier, m.alpha or 0.0)) for m in DEFAULT_MODELS[:2]]
        earlier = earlier + monthly[month]
    models = pre.sparkSession.createDataFrame(
        fits, "model string, forecast_month date, weights array<double>")
    error = data.predicted(F.col("weights")) - F.col("actual_zhvi")
    return (data.known.join(models, "forecast_month").withColumn("error", error)
            .groupBy("model", "forecast_month")
            .agg(F.count(F.lit(1)).alias("divisions"), F.avg(F.abs("error")).alias("mae"),
                 F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")))


def lasso_weights(design: Design, share: float = PENALTY_SHARE) -> list[tuple[str, float]]:
    """(feature, weight) of least squares with an L1 penalty on the scaled train rows.

    Minimises SSE / (2n) + penalty * sum(|b|), the intercept unpenalised. The penalty is
    ``share`` of the smallest one at which every weight is 0.
    """
    scaled = [f"s{i}" for i in range(len(design.names))]
    pull = design.train.agg(*[F.abs(F.covar_pop(c, TARGET)) for c in scaled]).first()
    penalty = share * max(pull)
    if penalty == 0:  # the target is constant, or no feature moves with it
        return [(n, 0.0) for n in design.names]
    model = LinearRegression(labelCol=TARGET, solver="normal", regParam=penalty, elasticNetParam=1.0,
                             standardization=False, maxIter=10_000, tol=1e-13).fit(design.train)
    return [(n, w if std != 0 else 0.0)
            for (n, w), std in zip(weights(model, design.names), design.scaler.stds)]


# ---------------------------------------------------------------- jobs

def forecast_next_month(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        panel_path: str | None = None) -> DataFrame:
    """Forecast every division's next month; write the forecasts and each model's errors.

    ``forecasts`` and ``metrics`` under the output folder hold them as CSV. The errors
    count the months whose value is known.
    """
    out = output_dir or run_dir(spark, "forecast")
    found = checkpointed(forecast_df(preprocess_panel(spark, source_dir, panel_path)))
    write_csv(found.orderBy("division", "forecast_month"), f"{out}/forecasts")
    by_model = found.filter(F.col("actual_zhvi").isNotNull()).unpivot(
        ["actual_zhvi"], list(FORECASTS), "model", "predicted_zhvi")
    write_csv(regression_metrics(by_model, by=["model"]), f"{out}/metrics")
    return found


def forecast_backtest(spark: SparkSession, source_dir: str, panel_path: str | None = None) -> DataFrame:
    """Errors of the next-month forecast, refitted every month on what was known by then."""
    return backtest_df(preprocess_panel(spark, source_dir, panel_path))


def home_value_drivers(spark: SparkSession, source_dir: str, panel_path: str | None = None) -> DataFrame:
    """Drivers of home value, ranked by the forecast's error without them."""
    return driver_errors_df(preprocess_panel(spark, source_dir, panel_path))


def feature_selection_lasso(spark: SparkSession, source_dir: str, panel_path: str | None = None,
                            share: float = PENALTY_SHARE) -> DataFrame:
    """(feature, weight, kept, rank): which features an L1-penalised fit keeps."""
    _, design = design_for_panel(spark, source_dir, panel_path)
    table = spark.createDataFrame(lasso_weights(design, share), WEIGHTS_SCHEMA)
    return ranked(table).select("feature", F.col("value").alias("weight"),
                                (F.col("value") != 0).alias("kept"), "rank")
