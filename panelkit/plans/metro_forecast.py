"""Forecast of every metro's home value three months ahead, by one model over all metros.

The model is a ridge regression with an indicator for each metro. Indicators never become
columns: a metro's weight follows from the means of its rows once the shared weights are
known, so the shared weights are solved first, from sums over rows and over metros. The
solution is that of the full ridge regression, for any number of metros.

Jobs:

* ``forecast_metro_next_quarter``  fit on the months before the cut-off, forecast those after it
* ``train_metro_model``            fit and save the model
* ``score_new_months``             forecast with a saved model, without fitting it again
* ``metro_forecast_accuracy``      each metro's errors, against assuming that nothing changes
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import month_text
from panelkit.operators.features import (Scaler, chronological_cutoff, drop_first_indicators, fit_scaler,
                                         vocabulary)
from panelkit.operators.models import regression_metrics
from panelkit.operators.moments import dot, products
from panelkit.operators.panel import add_time_index, earliest
from panelkit.plans.metro import METRO_SCHEMA, metro_month_features
from panelkit.plans.model import NUMERIC_FEATURES, SPLIT_RATIO, TARGET
from panelkit.session import checkpointed, run_dir
from panelkit.sources.sinks import validated_load, write_csv

MONTHS_AHEAD = 3
PENALTY = 1.0
PANEL_NEEDS = ["region_id", "region_name", "date", TARGET, *NUMERIC_FEATURES]
MEASURES = [TARGET, *NUMERIC_FEATURES, "time_index"]
SHARED_SCHEMA = ("origin date, cutoff date, trained_until date, months_ahead int, months array<string>, "
                 "means array<double>, stds array<double>, weights array<double>")


# ---------------------------------------------------------------- rows

@dataclass(frozen=True)
class MetroRows:
    """Rows that each forecast the home value some months after their own.

    ``complete`` holds the panel rows with all eight measures; ``rows`` those of them with a
    home value, plus ``forecast_month`` and ``actual_zhvi``, null where it is not known.
    """
    origin: dt.date
    cutoff: dt.date
    complete: DataFrame
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter((F.col("forecast_month") < F.lit(self.cutoff)) & F.col("actual_zhvi").isNotNull())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("forecast_month") >= F.lit(self.cutoff))


def _forecasting(panel: DataFrame, origin: dt.date, months_ahead: int) -> DataFrame:
    """Rows with all measures and a home value, with what the model reads of them."""
    known = panel.dropna(subset=[TARGET, *NUMERIC_FEATURES])
    return add_time_index(known, origin).select(
        "region_id", "region_name", F.add_months("date", months_ahead).alias("forecast_month"),
        month_text("date").alias("month"), *MEASURES)


def metro_rows(panel: DataFrame, months_ahead: int = MONTHS_AHEAD) -> MetroRows:
    """``panel``, one row per metro and month, as rows to learn from and to forecast."""
    complete = checkpointed(panel.dropna(subset=NUMERIC_FEATURES))
    origin = earliest(complete)
    if origin is None:
        raise ValueError("no panel row has all eight measures")
    # The value of the month ahead, found by its distance in months within the metro.
    ahead = (Window.partitionBy("region_id").orderBy("time_index")
             .rangeBetween(months_ahead, months_ahead))
    rows = _forecasting(complete, origin, months_ahead).withColumn("actual_zhvi", F.first(TARGET).over(ahead))
    return MetroRows(origin, chronological_cutoff(complete, SPLIT_RATIO).cutoff,
                     complete.withColumn("month", month_text("date")), checkpointed(rows))


# ---------------------------------------------------------------- model

@dataclass(frozen=True)
class MetroModel:
    """A fitted forecast with all that scoring needs.

    ``effects`` has one row (region_id, effect) per metro trained on and stays distributed;
    everything else is as long as the list of features.
    """
    origin: dt.date
    cutoff: dt.date
    trained_until: dt.date
    months_ahead: int
    months: list[str]
    means: list[float]
    stds: list[float]
    weights: list[float]
    effects: DataFrame

    def forecasts(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``predicted_zhvi`` and ``seen``, whether the metro was trained on.

        Each row is forecast by itself. A metro or month that was not trained on has no
        indicator and is forecast by the other weights.
        """
        data, names = _features(rows, self.months)
        scaler = Scaler((*names, "actual_zhvi"), tuple(self.means), tuple(self.stds))
        value = (dot(F.array(F.lit(1.0), *[scaler.scaled(n) for n in names]), F.array(*map(F.lit, self.weights)))
                 + F.coalesce("effect", F.lit(0.0)))
        return (data.join(self.effects, "region_id", "left")
                .select(*rows.columns, (value * scaler.divisors[-1] + scaler.means[-1]).alias("predicted_zhvi"),
                        F.col("effect").isNotNull().alias("seen")))


def _features(rows: DataFrame, months: list[str]) -> tuple[DataFrame, list[str]]:
    """``rows`` plus the model's columns f0..fN, and their names."""
    values = [F.col(c) for c in MEASURES] + [m.expr() for m in drop_first_indicators("month", months)]
    names = [f"f{i}" for i in range(len(values))]
    return rows.withColumns({n: v.cast("double") for n, v in zip(names, values)}), names


def fit_metro_model(data: MetroRows, categories: DataFrame, months_ahead: int = MONTHS_AHEAD,
                    penalty: float = PENALTY) -> MetroModel:
    """Ridge on the train rows, with indicators for the metros and months of ``categories``.

    The smallest ``region_id`` and the first month in text order have no indicator. Scaling
    and weights see train rows only.
    """
    months = vocabulary(categories, "month")
    baseline = categories.agg(F.min("region_id")).first()[0]
    train, names = _features(data.train, months)
    until = train.agg(F.max("forecast_month")).first()[0]
    if until is None:
        raise ValueError(f"no month before the cut-off has a known value {months_ahead} months on")

    scaler = fit_scaler(train, [*names, "actual_zhvi"])
    scaled = [scaler.scaled(n) for n in scaler.names]
    total = products(train, [F.lit(1.0), *scaled])[True]

    # A metro's indicator has the variance p (1 - p), p being its share of the rows; this
    # is what the penalty weighs its effect with. Constant indicators have no effect.
    share = F.col("n") / F.lit(float(total[0, 0]))
    pull = F.when((F.col("region_id") == F.lit(baseline)) | (share == 1), 0.0).otherwise(
        F.col("n") / (F.col("n") + F.lit(penalty) * share * (1 - share)))
    metros = (train.groupBy("region_id")
              .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(scaled)])
              .withColumn("pull", pull))
    means = [F.lit(1.0), *[F.col(f"m{i}") for i in range(len(scaled))]]
    explained = products(metros, [F.sqrt(F.col("pull") * F.col("n")) * m for m in means])[True]
    left = total - explained
    weights = np.linalg.solve(left[:-1, :-1] + penalty * np.diag([0.0] + [1.0] * len(names)),
                              left[:-1, -1]).tolist()
    effects = metros.select("region_id", (F.col("pull") * (
        means[-1] - dot(F.array(*means[:-1]), F.array(*map(F.lit, weights))))).alias("effect"))
    return MetroModel(data.origin, data.cutoff, until, months_ahead, months, list(scaler.means),
                      list(scaler.stds), weights, effects)


def save_metro_model(model: MetroModel, path: str) -> None:
    """Write the model to a new folder; what is not complete cannot be loaded."""
    model.effects.write.parquet(f"{path}/effects")
    shared = (model.origin, model.cutoff, model.trained_until, model.months_ahead, model.months,
              model.means, model.stds, model.weights)
    (model.effects.sparkSession.createDataFrame([shared], SHARED_SCHEMA).coalesce(1)
     .write.parquet(f"{path}/shared"))


def load_metro_model(spark: SparkSession, path: str) -> MetroModel:
    shared = spark.read.schema(SHARED_SCHEMA).parquet(f"{path}/shared").first()
    return MetroModel(*shared, effects=spark.read.parquet(f"{path}/effects"))


# ---------------------------------------------------------------- transforms

def metro_forecasts(panel: DataFrame, months_ahead: int = MONTHS_AHEAD, penalty: float = PENALTY) -> DataFrame:
    """Every forecast from the cut-off on, with this month's value ``zhvi`` beside it."""
    data = metro_rows(panel, months_ahead)
    return fit_metro_model(data, data.complete, months_ahead, penalty).forecasts(data.test)


def metro_forecast_df(panel: DataFrame, months_ahead: int = MONTHS_AHEAD,
                      penalty: float = PENALTY) -> DataFrame:
    """(region_id, region_name, forecast_month, actual_zhvi, predicted_zhvi) from the cut-off on.

    ``panel`` has one row per metro and month. Rows without all eight measures are left out;
    rows without a home value forecast nothing. Scaling and weights see only rows whose
    forecast month lies before the cut-off and whose value is known. A metro without such
    rows is forecast by the shared weights alone.
    """
    return metro_forecasts(panel, months_ahead, penalty).select(
        "region_id", "region_name", "forecast_month", "actual_zhvi", "predicted_zhvi")


def scored_months_df(model: MetroModel, panel: DataFrame) -> DataFrame:
    """Forecasts of ``panel``'s rows by a model fitted before, from its cut-off on.

    Columns: region_id, region_name, forecast_month, predicted_zhvi, seen, trained_until.
    No row's forecast depends on another row of ``panel``.
    """
    rows = _forecasting(panel, model.origin, model.months_ahead).filter(
        F.col("forecast_month") >= F.lit(model.cutoff))
    return model.forecasts(rows).select("region_id", "region_name", "forecast_month", "predicted_zhvi", "seen",
                                        F.lit(model.trained_until).alias("trained_until"))


def forecast_accuracy_df(forecasts: DataFrame) -> DataFrame:
    """Errors per metro of the forecast and of leaving this month's value as it is.

    Months without a known value don't count; a metro without any other has no row.
    """
    known = forecasts.filter(F.col("actual_zhvi").isNotNull())
    found = {}
    for prefix, column in (("", "predicted_zhvi"), ("unchanged_", TARGET)):
        error = F.col(column) - F.col("actual_zhvi")
        mae = F.avg(F.abs(error))
        # Rounding can put the root of a mean of equal squares just below their mean size.
        found |= {f"{prefix}mae": mae, f"{prefix}rmse": F.greatest(F.sqrt(F.avg(error * error)), mae)}
    return (known.groupBy("region_id")
            .agg(F.min("region_name").alias("region_name"), F.count(F.lit(1)).alias("months"),
                 *[c.alias(n) for n, c in found.items()])
            .withColumn("better", F.col("rmse") < F.col("unchanged_rmse")))


# ---------------------------------------------------------------- jobs

def _panel(spark: SparkSession, source_dir: str, panel_path: str | None) -> DataFrame:
    if panel_path is None:
        return metro_month_features(spark, source_dir)
    return validated_load(spark, panel_path, METRO_SCHEMA, PANEL_NEEDS).select(*PANEL_NEEDS)


def forecast_metro_next_quarter(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                panel_path: str | None = None) -> DataFrame:
    """Forecast every metro three months ahead; write the forecasts and their errors.

    ``panel_path`` names a metro panel written before; only that table is read then.
    ``forecasts`` and ``metrics`` under the output folder hold them as CSV. The errors
    count the months whose value is known.
    """
    out = output_dir or run_dir(spark, "metro_forecast")
    found = checkpointed(metro_forecast_df(_panel(spark, source_dir, panel_path)))
    write_csv(found, f"{out}/forecasts")
    known = found.filter(F.col("actual_zhvi").isNotNull())
    write_csv(regression_metrics(known).select("mae", "rmse"), f"{out}/metrics")
    return found


def train_metro_model(spark: SparkSession, source_dir: str, model_path: str,
                      panel_path: str | None = None) -> None:
    """Fit the metro model on the months before the cut-off and save it to ``model_path``.

    All it knows, categories included, comes from its train rows.
    """
    data = metro_rows(_panel(spark, source_dir, panel_path))
    save_metro_model(fit_metro_model(data, data.train), model_path)


def score_new_months(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     model_path: str | None = None, panel_path: str | None = None) -> DataFrame:
    """Forecast the metro panel with a saved model; write the forecasts as CSV.

    Without ``model_path`` a model is first trained and saved under the output folder. The
    metro panel is built from the sources unless ``panel_path`` names a written one.
    """
    out = output_dir or run_dir(spark, "metro_scores")
    if panel_path is None:
        panel_path = f"{out}/panel"
        metro_month_features(spark, source_dir, panel_path)
    if model_path is None:
        model_path = f"{out}/model"
        train_metro_model(spark, source_dir, model_path, panel_path)
    found = checkpointed(scored_months_df(load_metro_model(spark, model_path), _panel(spark, source_dir, panel_path)))
    write_csv(found, f"{out}/forecasts")
    return found


def metro_forecast_accuracy(spark: SparkSession, source_dir: str, panel_path: str | None = None) -> DataFrame:
    """How far each metro's forecasts miss, and whether they beat an unchanged value."""
    return forecast_accuracy_df(metro_forecasts(_panel(spark, source_dir, panel_path)))
