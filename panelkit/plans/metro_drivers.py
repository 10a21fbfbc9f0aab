"""What drives home values and their growth, over all metros and months.

Jobs:

* ``home_value_effects``   dollars that one unit more of each driver adds, and how drivers overlap
* ``home_growth_drivers``  how often an L1-penalised fit of growth, redone every month, keeps each driver

Both fits are solved from sums of column products: one pass over the rows, whatever their number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import month_text
from panelkit.operators.features import drop_first_indicators, fit_scaler, vocabulary
from panelkit.operators.moments import overlaps, products, solve, solve_lasso
from panelkit.operators.panel import add_time_index, earliest
from panelkit.plans.forecast import PENALTY_SHARE
from panelkit.plans.metro import MISSING_CODE, metro_month_features
from panelkit.plans.metro_forecast import MEASURES, metro_rows
from panelkit.plans.model import NUMERIC_FEATURES, TARGET, feature_list
from panelkit.session import checkpointed


# ---------------------------------------------------------------- transforms

def value_effects_df(panel: DataFrame) -> DataFrame:
    """(feature, effect, overlap) of least squares of home value on the unscaled features.

    Features are the eight measures, the month counter and the division and month
    indicators. ``overlap`` is null where the other features determine this one, and the
    effect is then shared between them. Rows that lack a value or measure are left out.
    """
    complete = panel.dropna(subset=[TARGET, *NUMERIC_FEATURES])
    origin = earliest(complete)
    if origin is None:
        raise ValueError("no panel row has a home value and all eight measures")
    complete = checkpointed(add_time_index(complete, origin).withColumn("month", month_text("date")))
    names, divisions, months = feature_list(complete)
    values = [F.col(c) for c in [*NUMERIC_FEATURES, "time_index"]] + [i.expr() for i in divisions + months]
    columns = [f"f{i}" for i in range(len(names))]
    rows = complete.select(TARGET, *[v.cast("double").alias(c) for v, c in zip(values, columns)])
    scaler = fit_scaler(rows, [*columns, TARGET])
    total = products(rows, [F.lit(1.0), *map(scaler.scaled, scaler.names)])[True]
    *divisors, dollars = scaler.divisors
    effects = [w * dollars / d for w, d in zip(solve(total)[1:], divisors)]
    return panel.sparkSession.createDataFrame(
        list(zip(names, effects, overlaps(total))), "feature string, effect double, overlap double")


def growth_drivers_df(panel: DataFrame, share: float = PENALTY_SHARE) -> DataFrame:
    """(feature, refits, kept_in, mean_weight, rank) of growth over the months ahead.

    Growth is refitted for every forecast month from the cut-off on, on the rows of all
    earlier forecast months. Column products are summed once per month; each refit adds up
    those of the months before it.
    """
    data = metro_rows(panel)
    known = data.rows.filter((F.col(TARGET) > 0) & F.col("actual_zhvi").isNotNull())
    months = drop_first_indicators("month", vocabulary(data.complete, "month"))
    names = [*MEASURES, *(m.name for m in months)]
    columns = [f"f{i}" for i in range(len(names))]
    values = [F.col(c) for c in MEASURES] + [m.expr() for m in months]
    rows = checkpointed(known.select("forecast_month", (F.col("actual_zhvi") / F.col(TARGET) - 1).alias("growth"),
                                     *[v.cast("double").alias(c) for v, c in zip(values, columns)]))
    if rows.isEmpty():
        raise ValueError("no panel row has a home value and a known later one")
    scaler = fit_scaler(rows, columns)
    monthly = products(rows, [F.lit(1.0), *map(scaler.scaled, columns), F.col("growth")], by="forecast_month")
    earlier, weights = 0.0, []
    for month in sorted(monthly):
        if month >= data.cutoff and np.ndim(earlier):
            weights.append(solve_lasso(earlier, share))
        earlier = earlier + monthly[month]
    found = np.array(weights).reshape(len(weights), len(names))
    means = found.mean(0) if len(weights) else np.zeros(len(names))
    table = panel.sparkSession.createDataFrame(
        [(n, len(weights), int(k), float(m)) for n, k, m in zip(names, (found != 0).sum(0), means)],
        "feature string, refits long, kept_in long, mean_weight double")
    order = Window.orderBy(F.desc("kept_in"), F.desc(F.abs("mean_weight")), "feature")
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


# ---------------------------------------------------------------- jobs

def home_value_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What one unit more of each driver adds to a metro's home value, in dollars."""
    return value_effects_df(metro_month_features(spark, source_dir, missing_code=MISSING_CODE))


def home_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers of metros' growth over the next quarter, ranked by how steadily a fit keeps them."""
    return growth_drivers_df(metro_month_features(spark, source_dir, missing_code=MISSING_CODE))
