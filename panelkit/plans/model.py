"""Entry point 'model': model-ready panel -> preprocessing, split, scaling, models.

Jobs:

* ``preprocess_panel``        deduplicate, require the eight measures, month counter, month text
* ``panel_period_domain``     ordered distinct months with the counter's origin
* ``time_split_sides``        chronological train/test split at 80% of the distinct months
* ``one_hot_features``        division and month indicators (first category dropped), long form
* ``design_matrix_columns``   ordered model features
* ``scaler_statistics``       train mean, population deviation and divisor per feature
* ``scaled_features``         the scaled design matrix, long form
* ``linear_predictions`` / ``ridge_predictions`` / ``forest_predictions``
* ``linear_weights`` / ``ridge_weights`` / ``forest_importances``
* ``model_metrics``           MAE, RMSE, R^2 of linear and ridge
* ``model_predictions``       all three prediction sets, tagged and written per model
* ``top_features``            the fifteen strongest features of each model
* ``train_and_report``        the whole entry point over the written panel
* ``lagged_target_weights`` / ``lagged_target_predictions``  least squares plus last month's value

Every job can start from a written panel, ``panel_path``; without one it builds the panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import month_text
from panelkit.operators.features import (Indicator, Scaler, Split, chronological_cutoff,
                                         decode_indicators, drop_first_indicators, fit_scaler,
                                         long_form, tag_side, vocabulary)
from panelkit.operators.models import (DEFAULT_MODELS, MODEL_TYPES, ForestParams, ModelConfig,
                                       assemble, fit, ranked, regression_metrics, weights)
from panelkit.operators.panel import (add_time_index, dedupe_keep_first, earliest, group_lag,
                                      period_domain)
from panelkit.plans import enrich
from panelkit.session import checkpointed, run_dir
from panelkit.sources.sinks import validated_load, write_csv

NUMERIC_FEATURES = ["hpi", "unemployment_rate", "total_population", "median_income",
                    "bachelors_pct", "total_households", "construction_permits",
                    "rental_vacancy_rate"]
TARGET = "zhvi"
REQUIRED_COLUMNS = ["division", "date", TARGET, *NUMERIC_FEATURES]
# Label written for the division that has no indicator, as the saved results spell it.
BASELINE_DIVISION_LABEL = "East_North_Central"
SPLIT_RATIO = 0.8
TOP_K = 15

WEIGHTS_SCHEMA = T.StructType([T.StructField("feature", T.StringType()),
                               T.StructField("value", T.DoubleType())])


# ---------------------------------------------------------------- preprocessing

def in_panel_order(panel: DataFrame) -> DataFrame:
    """``panel`` plus ``_row``, which sorts rows by file name and place in the file.

    Scans read large files first, so the row number alone is not the panel's order. A
    frame that no file backs keeps its own order.
    """
    row = F.monotonically_increasing_id()
    try:
        ordered = panel.withColumn("_row", F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            row.alias("row")))
        ordered.schema
        return ordered
    except AnalysisException:
        return panel.withColumn("_row", row)


def preprocess_df(panel: DataFrame) -> DataFrame:
    """First row per (division, date) in panel order, complete measures, month
    counter from the earliest remaining date, and the month as text."""
    deduped = dedupe_keep_first(in_panel_order(panel), ["division", "date"], ["_row"]).drop("_row")
    # Materialised once: the origin, vocabularies, cut-off and scaler all read it.
    complete = checkpointed(deduped.dropna(subset=NUMERIC_FEATURES))
    origin = earliest(complete)
    if origin is None:
        raise ValueError("no panel row has all eight measures")
    return add_time_index(complete, origin).withColumn("month", month_text("date"))


@dataclass
class Design:
    """A scaled design matrix ready for fitting.

    ``rows`` holds division, date, zhvi, side, the raw feature columns f0..fN,
    their scaled versions s0..sN and the assembled ``features`` vector, for the
    rows with a non-null target.
    """
    names: list[str]
    division_indicators: list[Indicator]
    split: Split
    scaler: Scaler
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "test")


def feature_list(pre: DataFrame) -> tuple[list[str], list[Indicator], list[Indicator]]:
    """Ordered feature names: measures, time_index, division then month indicators.

    Categories come from the whole preprocessed panel, train and test together.
    """
    div = drop_first_indicators("division", vocabulary(pre, "division"))
    mon = drop_first_indicators("month", vocabulary(pre, "month"))
    names = NUMERIC_FEATURES + ["time_index"] + [i.name for i in div] + [i.name for i in mon]
    return names, div, mon


def build_design(pre: DataFrame, rows: DataFrame | None = None, ratio: float = SPLIT_RATIO,
                 extra: list[str] | None = None) -> Design:
    """Split ``rows`` (default: ``pre``) on its dates, build the features named by
    ``pre``'s vocabularies plus ``extra`` columns, and scale on train rows."""
    rows = pre if rows is None else rows
    names, div, mon = feature_list(pre)
    extra = extra or []
    names = names + extra
    exprs = ([F.col(c).cast("double") for c in NUMERIC_FEATURES + ["time_index"]]
             + [i.expr().cast("double") for i in div + mon]
             + [F.col(c).cast("double") for c in extra])
    split = chronological_cutoff(rows, ratio)
    tagged = tag_side(rows, split)
    raw = tagged.select("division", "date", TARGET, "side",
                        *[e.alias(f"f{i}") for i, e in enumerate(exprs)])
    fitted = raw.filter(F.col(TARGET).isNotNull())
    internal = [f"f{i}" for i in range(len(names))]
    if fitted.filter(F.col("side") == "train").limit(1).count() == 0:
        raise ValueError("no training row has a target value")
    scaler = fit_scaler(fitted.filter(F.col("side") == "train"), internal)
    scaled = fitted.withColumns({f"s{i}": scaler.scaled(c) for i, c in enumerate(internal)})
    vec = assemble(scaled, [f"s{i}" for i in range(len(names))])
    div_internal = [Indicator(f"f{len(NUMERIC_FEATURES) + 1 + k}", "division", ind.value)
                    for k, ind in enumerate(div)]
    return Design(names, div_internal, split, scaler, checkpointed(vec))


def design_for_panel(spark: SparkSession, source_dir: str, panel_path: str | None = None
                     ) -> tuple[DataFrame, Design]:
    pre = preprocess_panel(spark, source_dir, panel_path)
    return pre, build_design(pre)


def predictions_df(design: Design, model, baseline: str = BASELINE_DIVISION_LABEL
                   ) -> DataFrame:
    """(date, division_name, actual_zhvi, predicted_zhvi) of the test rows."""
    scored = model.transform(design.test)
    return scored.select(
        "date", decode_indicators(design.division_indicators, baseline).alias("division_name"),
        F.col(TARGET).alias("actual_zhvi"), F.col("prediction").alias("predicted_zhvi"))


def weights_df(spark: SparkSession, design: Design, model) -> DataFrame:
    """(feature, value, rank): weights or importances, largest magnitude first."""
    table = spark.createDataFrame(weights(model, design.names), WEIGHTS_SCHEMA)
    return ranked(table)


# ---------------------------------------------------------------- jobs: preprocessing

def preprocess_panel(spark: SparkSession, source_dir: str, panel_path: str | None = None
                     ) -> DataFrame:
    return preprocess_df(enrich.model_ready_df(spark, source_dir, panel_path))


def panel_period_domain(spark: SparkSession, source_dir: str, panel_path: str | None = None
                        ) -> DataFrame:
    return period_domain(preprocess_panel(spark, source_dir, panel_path))


def time_split_sides(spark: SparkSession, source_dir: str, panel_path: str | None = None
                     ) -> DataFrame:
    pre = preprocess_panel(spark, source_dir, panel_path)
    split = chronological_cutoff(pre, SPLIT_RATIO)
    return tag_side(pre, split).select("division", "date", "side",
                                       F.lit(split.cutoff).alias("cutoff"))


def one_hot_features(spark: SparkSession, source_dir: str, panel_path: str | None = None
                     ) -> DataFrame:
    pre = preprocess_panel(spark, source_dir, panel_path)
    _, div, mon = feature_list(pre)
    return long_form(pre, ["division", "date"], {i.name: i.expr() for i in div + mon}, "int")


def design_matrix_columns(spark: SparkSession, source_dir: str, panel_path: str | None = None
                          ) -> DataFrame:
    names, _, _ = feature_list(preprocess_panel(spark, source_dir, panel_path))
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType())])
    return spark.createDataFrame(list(enumerate(names, start=1)), schema)


def scaler_statistics(spark: SparkSession, source_dir: str, panel_path: str | None = None
                      ) -> DataFrame:
    _, design = design_for_panel(spark, source_dir, panel_path)
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("mean", T.DoubleType()),
                           T.StructField("std", T.DoubleType()),
                           T.StructField("divisor", T.DoubleType())])
    rows = [(design.names[i], m, s, d) for i, (_, m, s, d) in enumerate(design.scaler.rows())]
    return spark.createDataFrame(rows, schema)


def scaled_features(spark: SparkSession, source_dir: str, panel_path: str | None = None
                    ) -> DataFrame:
    _, design = design_for_panel(spark, source_dir, panel_path)
    return long_form(design.rows, ["division", "date", "side"],
                     {n: F.col(f"s{i}") for i, n in enumerate(design.names)}).select(
        "division", "date", "feature", "side", "value")


# ---------------------------------------------------------------- jobs: models

def _model_result(spark, source_dir, panel_path, config: ModelConfig):
    _, design = design_for_panel(spark, source_dir, panel_path)
    model = fit(design.train, TARGET, config)
    return design, model


def linear_predictions(spark: SparkSession, source_dir: str, panel_path: str | None = None
                       ) -> DataFrame:
    return predictions_df(*_model_result(spark, source_dir, panel_path, DEFAULT_MODELS[0]))


def ridge_predictions(spark: SparkSession, source_dir: str, panel_path: str | None = None
                      ) -> DataFrame:
    return predictions_df(*_model_result(spark, source_dir, panel_path, DEFAULT_MODELS[1]))


def forest_predictions(spark: SparkSession, source_dir: str, panel_path: str | None = None
                       ) -> DataFrame:
    return predictions_df(*_model_result(spark, source_dir, panel_path, DEFAULT_MODELS[2]))


def linear_weights(spark: SparkSession, source_dir: str, panel_path: str | None = None
                   ) -> DataFrame:
    return weights_df(spark, *_model_result(spark, source_dir, panel_path, DEFAULT_MODELS[0]))


def ridge_weights(spark: SparkSession, source_dir: str, panel_path: str | None = None
                  ) -> DataFrame:
    return weights_df(spark, *_model_result(spark, source_dir, panel_path, DEFAULT_MODELS[1]))


def forest_importances(spark: SparkSession, source_dir: str, panel_path: str | None = None
                       ) -> DataFrame:
    design, model = _model_result(spark, source_dir, panel_path, DEFAULT_MODELS[2])
    table = spark.createDataFrame(weights(model, design.names), WEIGHTS_SCHEMA)
    return ranked(table, by_magnitude=False)


@dataclass
class Comparison:
    predictions: DataFrame
    weights: DataFrame
    metrics: DataFrame


def compare_models(spark: SparkSession, design: Design,
                   configs: tuple[ModelConfig, ...] = DEFAULT_MODELS,
                   forest: ForestParams = ForestParams()) -> Comparison:
    """Fit every configuration on one split; tag predictions and weights by model."""
    preds, ws = [], []
    for cfg in configs:
        model = fit(design.train, TARGET, cfg, forest)
        preds.append(predictions_df(design, model).withColumn("model", F.lit(cfg.name)))
        table = spark.createDataFrame(weights(model, design.names), WEIGHTS_SCHEMA)
        ws.append(ranked(table, by_magnitude=cfg.type != "rf").withColumn("model", F.lit(cfg.name)))
    pred = preds[0]
    for p in preds[1:]:
        pred = pred.unionByName(p)
    w = ws[0]
    for x in ws[1:]:
        w = w.unionByName(x)
    pred = checkpointed(pred)
    return Comparison(pred, w, regression_metrics(pred, by=["model"]))


def model_metrics(spark: SparkSession, source_dir: str, panel_path: str | None = None
                  ) -> DataFrame:
    _, design = design_for_panel(spark, source_dir, panel_path)
    cmp = compare_models(spark, design, DEFAULT_MODELS[:2])
    return cmp.metrics.select("model", "mae", "rmse", "r2")


def model_predictions(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      panel_path: str | None = None) -> DataFrame:
    """All three prediction sets; each written as its own CSV folder per model."""
    _, design = design_for_panel(spark, source_dir, panel_path)
    cmp = compare_models(spark, design)
    out = output_dir or run_dir(spark, "predictions")
    write_csv(cmp.predictions.orderBy("model", "date", "division_name"), out,
              partition_by=["model"])
    return cmp.predictions.select("model", "date", "division_name", "actual_zhvi",
                                  "predicted_zhvi")


def top_features(spark: SparkSession, source_dir: str, panel_path: str | None = None
                 ) -> DataFrame:
    _, design = design_for_panel(spark, source_dir, panel_path)
    cmp = compare_models(spark, design)
    return (cmp.weights.filter(F.col("rank") <= TOP_K)
            .select("model", "rank", "feature", "value"))


def train_and_report(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     panel_path: str | None = None,
                     configs: tuple[ModelConfig, ...] = DEFAULT_MODELS) -> DataFrame:
    """Validate the written panel, compare the models, write predictions and weights
    per model (largest magnitude first) and return one metrics row per model.

    Without ``panel_path`` the 'features' entry point runs first and writes it.
    """
    for cfg in configs:
        if cfg.type not in MODEL_TYPES:
            raise ValueError(f"{cfg.name}: model type {cfg.type!r} is none of linear, ridge, rf")
    out = output_dir or run_dir(spark, "model_report")
    if panel_path is None:
        panel_path = f"{out}/model_ready_panel"
        enrich.enrich_panel(spark, source_dir, panel_path)
    panel = validated_load(spark, panel_path, enrich.PANEL_SCHEMA, REQUIRED_COLUMNS)
    design = build_design(preprocess_df(panel))
    cmp = compare_models(spark, design, configs)
    write_csv(cmp.predictions.orderBy("model", "date", "division_name"),
              f"{out}/predictions", partition_by=["model"])
    write_csv(cmp.weights.orderBy("model", "rank").select("model", "feature", "value"),
              f"{out}/coefficients", partition_by=["model"])
    return cmp.metrics.select("model", "mae", "rmse", "r2")


# ---------------------------------------------------------------- jobs: lagged target

def _lagged_design(spark: SparkSession, source_dir: str, panel_path: str | None = None
                   ) -> tuple[Design, object]:
    pre = preprocess_panel(spark, source_dir, panel_path)
    lagged = group_lag(pre, {"zhvi_lag1": TARGET})
    rows = lagged.filter(F.col(TARGET).isNotNull() & F.col("zhvi_lag1").isNotNull())
    design = build_design(pre, rows, extra=["zhvi_lag1"])
    return design, fit(design.train, TARGET, DEFAULT_MODELS[0])


def lagged_target_weights(spark: SparkSession, source_dir: str, panel_path: str | None = None
                          ) -> DataFrame:
    design, model = _lagged_design(spark, source_dir, panel_path)
    return weights_df(spark, design, model)


def lagged_target_predictions(spark: SparkSession, source_dir: str, panel_path: str | None = None
                              ) -> DataFrame:
    return predictions_df(*_lagged_design(spark, source_dir, panel_path))


# ---------------------------------------------------------------- reference SQL

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES)

_PREPROCESS = f"""
pre_complete AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY division, date) AS _rn
                 FROM enrich_panel)
  WHERE _rn = 1 AND {_COMPLETE}),
preprocess_panel AS (
  SELECT division, date, zhvi, {', '.join(NUMERIC_FEATURES)},
         CAST((year(date) - year(o.origin)) * 12 + month(date) - month(o.origin) AS INT)
           AS time_index,
         CAST(month(date) AS VARCHAR) AS month
  FROM pre_complete, (SELECT min(date) AS origin FROM pre_complete) o),
split_dates AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INT) AS position
                FROM (SELECT DISTINCT date FROM preprocess_panel)),
split_cut AS (SELECT date AS cutoff FROM split_dates
              WHERE position = (SELECT CAST(floor(count(*) * {SPLIT_RATIO}) AS INT)
                                FROM split_dates)),
time_split_sides AS (
  SELECT p.division, p.date, CASE WHEN p.date < c.cutoff THEN 'train' ELSE 'test' END AS side,
         c.cutoff
  FROM preprocess_panel p, split_cut c),
categories AS (
  SELECT 'division' AS kind, division AS v FROM preprocess_panel
  WHERE division <> (SELECT min(division) FROM preprocess_panel)
  UNION SELECT 'month', month FROM preprocess_panel
  WHERE month <> (SELECT min(month) FROM preprocess_panel)),
one_hot_features AS (
  SELECT p.division, p.date, c.kind || '_' || c.v AS feature,
         CAST(CASE WHEN c.kind = 'division' THEN p.division = c.v ELSE p.month = c.v END AS INT)
           AS value
  FROM preprocess_panel p, categories c),
design_matrix_columns AS (
  SELECT * FROM (VALUES {', '.join(f"({i}, '{n}')" for i, n in
                                   enumerate(NUMERIC_FEATURES + ['time_index'], start=1))})
         t(position, feature)
  UNION ALL
  SELECT CAST(9 + row_number() OVER (ORDER BY CASE kind WHEN 'division' THEN 0 ELSE 1 END, v)
              AS INT), kind || '_' || v
  FROM categories),
design_long AS (
  {' UNION ALL '.join(f"SELECT division, date, zhvi, '{c}' AS feature, CAST({c} AS DOUBLE) AS x "
                      "FROM preprocess_panel" for c in NUMERIC_FEATURES + ['time_index'])}
  UNION ALL
  SELECT o.division, o.date, p.zhvi, o.feature, CAST(o.value AS DOUBLE)
  FROM one_hot_features o JOIN preprocess_panel p USING (division, date)),
scaler_statistics AS (
  SELECT d.feature, avg(d.x) AS mean, stddev_pop(d.x) AS std,
         CASE WHEN stddev_pop(d.x) = 0 THEN 1.0 ELSE stddev_pop(d.x) END AS divisor
  FROM design_long d JOIN time_split_sides s USING (division, date)
  WHERE s.side = 'train' AND d.zhvi IS NOT NULL
  GROUP BY d.feature),
scaled_features AS (
  SELECT d.division, d.date, d.feature, s.side, (d.x - c.mean) / c.divisor AS value
  FROM design_long d JOIN time_split_sides s USING (division, date)
  JOIN scaler_statistics c USING (feature)
  WHERE d.zhvi IS NOT NULL)"""

MODEL_INPUT_CTES = f"{enrich.ENRICH_PANEL_CTES}, {_PREPROCESS}"

PREPROCESS_PANEL_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM preprocess_panel"
PANEL_PERIOD_DOMAIN_SQL = f"""WITH {MODEL_INPUT_CTES}
SELECT s.position, s.date, count(*) AS divisions
FROM split_dates s JOIN preprocess_panel p USING (date) GROUP BY s.position, s.date"""
TIME_SPLIT_SIDES_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM time_split_sides"
ONE_HOT_FEATURES_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM one_hot_features"
DESIGN_MATRIX_COLUMNS_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM design_matrix_columns"
SCALER_STATISTICS_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM scaler_statistics"
SCALED_FEATURES_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM scaled_features"
