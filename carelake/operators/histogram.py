"""Equal-width histograms and Gaussian kernel density on a fixed grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond 39 bandwidths a Gaussian kernel term is below the smallest double,
# so dropping those terms leaves every density sum unchanged.
KERNEL_REACH = 39.0


def _bins_expr(bins) -> Column:
    return bins if isinstance(bins, Column) else F.lit(int(bins))


def histogram(values: DataFrame, value_col: str, bins, group_cols=()) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    lo and hi are the group's minimum and maximum (lo - 0.5 and hi + 0.5
    when equal); bin k of `bins` spans [lo + (k-1)w, lo + kw), the last bin
    also holding hi.  `bins` is an int or a Column over the per-group
    columns ``_n`` (value count), ``_min`` and ``_max``.

    Returns group columns, ``bin``, ``bin_low``, ``bin_high``, ``n_values``,
    ``n_total`` and ``width``.  Values are binned with a narrow projection
    and counted with a partial aggregate, so a large group costs no more
    than a small one; the per-group bounds are one row per group.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    vals = values.where(v.isNotNull()).select(*group_cols, v.cast("double").alias("_v"))
    stats = vals.groupBy(*group_cols).agg(F.count("_v").alias("_n"), F.min("_v").alias("_min"),
                                          F.max("_v").alias("_max")).where(F.col("_n") > 0)
    flat = F.col("_min") == F.col("_max")
    stats = stats.select(
        *group_cols, "_n", "_min", "_max",
        F.when(flat, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(flat, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_bins", _bins_expr(bins).cast("int"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))

    if group_cols:
        joined = vals.join(stats, group_cols)
    else:
        joined = vals.select("_v", *[stats.select(c).scalar().alias(c)
                                     for c in ("_lo", "_w", "_bins")])
    k = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1
    k = F.least(F.greatest(k, F.lit(1)), F.col("_bins"))
    binned = joined.withColumn("_k", k)
    low = F.col("_lo") + (F.col("_k") - 1) * F.col("_w")
    high = F.col("_lo") + F.col("_k") * F.col("_w")
    binned = binned.withColumn(
        "bin",
        F.when((F.col("_v") < low) & (F.col("_k") > 1), F.col("_k") - 1)
        .when((F.col("_v") >= high) & (F.col("_k") < F.col("_bins")), F.col("_k") + 1)
        .otherwise(F.col("_k")))
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("n_values"))
    grid = stats.select(*group_cols, "_n", "_lo", "_w",
                        F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    out = grid.join(counts, [*group_cols, "bin"], "left")
    return out.select(
        *group_cols, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.col("_n").alias("n_total"), F.col("_w").alias("width"))


def gaussian_kde(values: DataFrame, value_col: str, group_cols, points: int = 1000) -> DataFrame:
    """Gaussian kernel density per group on `points` evenly spaced grid points.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation); the grid
    runs from min - r/2 to max + r/2, r = max - min.  Groups with fewer than
    two distinct values give no rows.  Repeated values are collapsed to
    (value, count) first, and each distinct value only visits the grid
    points within KERNEL_REACH bandwidths, where its term is non-zero.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    vals = values.where(v.isNotNull()).select(*group_cols, v.cast("double").alias("_v"))
    stats = vals.groupBy(*group_cols).agg(
        F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.count_distinct("_v").alias("_d"),
    ).where(F.col("_d") >= 2)
    r = F.col("_max") - F.col("_min")
    stats = stats.select(
        *group_cols, "_n",
        (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"),
        (F.col("_min") - r / 2).alias("_g0"),
        (r * 2 / (points - 1)).alias("_step"),
    )
    distinct = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    j = distinct.join(stats, group_cols)
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    jlo = F.greatest(F.ceil((F.col("_v") - reach - F.col("_g0")) / F.col("_step")), F.lit(0))
    jhi = F.least(F.floor((F.col("_v") + reach - F.col("_g0")) / F.col("_step")),
                  F.lit(points - 1))
    spread = j.where(jlo <= jhi).select(
        *group_cols, "_v", "_c", "_h", "_g0", "_step",
        F.explode(F.sequence(jlo.cast("int"), jhi.cast("int"))).alias("point"))
    x = F.col("_g0") + F.col("point") * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    sums = spread.groupBy(*group_cols, "point").agg(
        F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    grid = stats.select(*group_cols, "_n", "_h", "_g0", "_step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, [*group_cols, "point"], "left")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(*group_cols, F.col("point").cast("int").alias("point"),
                      (F.col("_g0") + F.col("point") * F.col("_step")).alias("x"),
                      (F.coalesce("_k", F.lit(0.0)) / norm).alias("density"))
