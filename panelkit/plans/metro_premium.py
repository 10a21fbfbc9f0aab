"""How much more homes cost in a metro than its income, supply and market would suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.panel import add_time_index, earliest
from panelkit.operators.sparse import fit_indicators, fit_iterative, indicator_names
from panelkit.plans.metro import metro_month_features
from panelkit.plans.model import NUMERIC_FEATURES, TARGET
from panelkit.session import checkpointed

PENALTY = 1.0


def metro_premiums_df(panel: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(region_id, region_name, months, premium, rank): dollars above the average metro.

    One ridge model explains the home values of all metros by the eight measures, the month
    counter and an indicator per metro, however many there are. The premium is the metro's
    own weight less the mean over metros. Rows that lack a value or measure are left out.
    """
    complete = panel.dropna(subset=[TARGET, *NUMERIC_FEATURES])
    origin = earliest(complete)
    if origin is None:
        raise ValueError("no panel row has a home value and all eight measures")
    complete = add_time_index(complete, origin)
    features = fit_indicators(complete, [*NUMERIC_FEATURES, "time_index"], ["region_id"])
    rows = checkpointed(features.transform(complete).select("region_id", "region_name", TARGET, "features"))
    model = fit_iterative(rows, TARGET, penalty)
    weights = panel.sparkSession.createDataFrame(
        list(zip(indicator_names(features), model.coefficients.toArray().tolist())), "name string, weight double")
    metros = (rows.groupBy("region_id").agg(F.min("region_name").alias("region_name"), F.count("*").alias("months"))
              .withColumn("name", F.concat(F.lit("region_id_"), F.col("region_id").cast("string")))
              .join(weights, "name", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    premium = metros.withColumn("premium", F.col("weight") - F.lit(metros.agg(F.avg("weight")).first()[0]))
    return premium.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("premium"), "region_id"))).select("region_id", "region_name", "months", "premium", "rank")


def metro_premiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """The premium of every metro of the metro panel, largest first."""
    return metro_premiums_df(metro_month_features(spark, source_dir))
