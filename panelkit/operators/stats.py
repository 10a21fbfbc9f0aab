"""Exploratory statistics as tables: correlations, least-squares lines, bands.

Each statistic is built from the ``regr_*`` moment aggregates, which skip rows
where either input is null and merge partial results across partitions, so a
pooled fit over every row never gathers those rows in one task.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import checkpointed

# Counts of a resampled row beyond this have a chance below one in 10^17.
MOST_DRAWS = 18


def _moments(y: str, x: str, p: str) -> list[Column]:
    yc, xc = F.col(y), F.col(x)
    return [F.regr_count(yc, xc).alias(f"{p}n"), F.regr_sxx(yc, xc).alias(f"{p}sxx"),
            F.regr_syy(yc, xc).alias(f"{p}syy"), F.regr_sxy(yc, xc).alias(f"{p}sxy"),
            F.regr_avgx(yc, xc).alias(f"{p}ax"), F.regr_avgy(yc, xc).alias(f"{p}ay")]


def _line(p: str) -> dict[str, Column]:
    n, sxx, syy, sxy = (F.col(f"{p}{k}") for k in ("n", "sxx", "syy", "sxy"))
    ok = (n >= 2) & (sxx != 0)
    slope = F.when(ok, F.try_divide(sxy, sxx))
    return {
        "n": n.cast("long"),
        "slope": slope,
        "intercept": F.when(ok, F.col(f"{p}ay") - slope * F.col(f"{p}ax")),
        "r": F.when(ok & (syy != 0), F.try_divide(sxy, F.sqrt(sxx * syy))),
        "r2": F.when(ok & (syy != 0), F.try_divide(sxy * sxy, sxx * syy)),
    }


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x, y, r) for every ordered pair, each over the rows where both are non-null.

    r is null with fewer than two such rows or a constant column; r(x, x) = 1.
    One aggregate computes the moments of every unordered pair.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    aggs = []
    for i, j in pairs:
        aggs += _moments(columns[j], columns[i], f"p{i}_{j}_")
    row = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        p = f"p{i}_{j}_"
        n, sxx, syy, sxy = (F.col(f"{p}{k}") for k in ("n", "sxx", "syy", "sxy"))
        ok = (n >= 2) & (sxx != 0) & (syy != 0)
        r = F.when(ok, F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy)))
        entries.append(F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"),
                                r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(columns[j]).alias("x"), F.lit(columns[i]).alias("y"),
                                    r.alias("r")))
    return row.select(F.inline(F.array(*entries)))


def line_fits(df: DataFrame, y: str, xs: list[str], outputs: tuple[str, ...]) -> DataFrame:
    """One least-squares line of ``y`` on each of ``xs``, pooled over all rows.

    Columns: x, then ``outputs`` chosen from n, slope, intercept, r, r2.
    """
    aggs = []
    for k, x in enumerate(xs):
        aggs += _moments(y, x, f"m{k}_")
    row = df.agg(*aggs)
    entries = []
    for k, x in enumerate(xs):
        fit = _line(f"m{k}_")
        entries.append(F.struct(F.lit(x).alias("x"), *[fit[o].alias(o) for o in outputs]))
    return row.select(F.inline(F.array(*entries)))


def grouped_line_fits(df: DataFrame, group: str, y: str, x: str,
                      outputs: tuple[str, ...]) -> DataFrame:
    """One least-squares line of ``y`` on ``x`` per group with at least one complete row."""
    stats = df.groupBy(group).agg(*_moments(y, x, "g_"))
    fit = _line("g_")
    return stats.filter(F.col("g_n") >= 1).select(group, *[fit[o].alias(o) for o in outputs])


def confidence_band(points: DataFrame, z: float = 1.96) -> DataFrame:
    """Large-sample band around each fitted line, at every point used in its fit.

    ``points`` holds (fit, x_name, division, date, x, y). For each (fit, x_name):
    y_hat = intercept + slope x and half = z s sqrt(1/n + (x - xbar)^2 / Sxx), with
    s^2 the residual sum of squares over n - 2. Two aggregate passes: the line,
    then the residuals. Both have one row per (fit, x_name); the planner broadcasts
    them back when small and shuffles otherwise.
    """
    keys = ["fit", "x_name"]
    used = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = used.groupBy(*keys).agg(*_moments("y", "x", "b_"))
    line = _line("b_")
    stats = stats.select(*keys, line["n"].alias("_n"), line["slope"].alias("_slope"),
                         line["intercept"].alias("_icpt"), F.col("b_ax").alias("_xbar"),
                         F.col("b_sxx").alias("_sxx"))
    fitted = (used.join(stats, keys)
              .withColumn("y_hat", F.col("_icpt") + F.col("_slope") * F.col("x")))
    resid = fitted.groupBy(*keys).agg(
        F.sum((F.col("y") - F.col("y_hat")) ** 2).alias("_sse"))
    s = F.sqrt(F.try_divide(F.col("_sse"), F.col("_n") - 2))
    half = F.when(F.col("_n") >= 3, z * s * F.sqrt(
        1.0 / F.col("_n") + F.try_divide((F.col("x") - F.col("_xbar")) ** 2, F.col("_sxx"))))
    return (fitted.join(resid, keys)
            .withColumn("_half", half)
            .select("fit", "x_name", "division", "date", "x", "y_hat",
                    (F.col("y_hat") - F.col("_half")).alias("lower"),
                    (F.col("y_hat") + F.col("_half")).alias("upper")))


def _random_count(*seed: Column) -> Column:
    """A Poisson count with mean 1, fixed by ``seed``.

    Compares one uniform hash with the chances of at most 0, 1, 2, ... draws.
    """
    at = F.shiftrightunsigned(F.xxhash64(*seed), 11) / F.lit(float(1 << 53))
    chances = accumulate(math.exp(-1) / math.factorial(k) for k in range(MOST_DRAWS))
    return sum(((at >= F.lit(c)).cast("int") for c in chances), F.lit(0))


def resampled_band(points: DataFrame, refits: int = 1000, level: float = 0.95) -> DataFrame:
    """Band around each fitted line from refits on resampled rows, at every point used.

    ``points`` is as for ``confidence_band``, with one row per fit, x_name, division and date.
    Each refit weighs every row with a random count, so a refit is a handful of sums that
    merge across partitions. The counts follow from the row's key: neither partitions nor
    lost tasks change the band. Refits whose rows share one x give no line. The bounds are
    null where the line itself is.
    """
    keys = ["fit", "x_name"]
    used = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    line = _line("b_")
    lines = checkpointed(used.groupBy(*keys).agg(*_moments("y", "x", "b_")).select(
        *keys, line["slope"].alias("_slope"), F.col("b_ax").alias("_ax"), F.col("b_ay").alias("_ay")))
    # Centred values keep the sums of squares exact enough to subtract.
    centred = used.join(lines, keys).withColumns({"_x": F.col("x") - F.col("_ax"), "_y": F.col("y") - F.col("_ay")})
    x, y, w = F.col("_x"), F.col("_y"), F.col("_w")
    sums = (centred.withColumn("_refit", F.explode(F.sequence(F.lit(1), F.lit(refits))))
            .withColumn("_w", _random_count("_refit", *keys, "division", "date")).filter("_w > 0")
            .groupBy(*keys, "_refit")
            .agg(F.sum(w).alias("n"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
                 F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
                 F.min("x").alias("low"), F.max("x").alias("high"))
            .filter("low < high"))
    slope = F.expr("try_divide(sxy - sx * sy / n, sxx - sx * sx / n)")
    refitted = (sums.withColumn("slope", slope)
                .groupBy(*keys).agg(F.collect_list(F.struct(
                    "slope", ((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")).alias("at_mean")
                )).alias("_refits")))
    values = F.array_sort(F.transform("_refits", lambda r: r["at_mean"] + r["slope"] * F.col("_x")))

    def percentile(share: float) -> Column:
        place = F.lit(share) * (F.size("_values") - 1)
        below = F.try_element_at("_values", F.floor(place).cast("int") + 1)
        above = F.try_element_at("_values", F.ceil(place).cast("int") + 1)
        return F.when(F.col("_slope").isNotNull(), F.col("_ay") + below + (above - below) * (place - F.floor(place)))

    return (centred.join(refitted, keys, "left").withColumn("_values", values)
            .select(*keys, "division", "date", "x", (F.col("_ay") + F.col("_slope") * F.col("_x")).alias("y_hat"),
                    percentile((1 - level) / 2).alias("lower"), percentile((1 + level) / 2).alias("upper")))
