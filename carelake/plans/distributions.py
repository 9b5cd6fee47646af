"""Chart-ready distribution tables: the numbers behind the report charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.histogram import gaussian_kde, histogram


def age_histogram(patients: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width age bins with the overall mean and median on every row."""
    ages = patients.where(F.col("age_years").isNotNull()).select("age_years")
    h = histogram(ages, "age_years", bins)
    mean = ages.select(F.avg("age_years")).scalar()
    median = ages.select(F.median("age_years").cast("double")).scalar()
    return h.select("bin", "bin_low", "bin_high", F.col("n_values").alias("patients"),
                    mean.alias("age_mean"), median.alias("age_median"))


def lab_histograms(labs: DataFrame, lab_ranges: DataFrame, tests: DataFrame,
                   bins: int = 30) -> DataFrame:
    """Density histograms (density * width sums to 1) of the chosen tests,
    with normal range and unit."""
    from carelake.plans.analytics import _range_bounds
    vals = labs.where(F.col("test_value").isNotNull()) \
        .join(tests.select("test_name"), "test_name", "left_semi") \
        .select("test_name", "test_value")
    h = histogram(vals, "test_value", bins, ["test_name"])
    ranges = _range_bounds(lab_ranges).select("test_name", "normal_low", "normal_high", "unit")
    return h.join(ranges, "test_name", "left").select(
        "test_name", "bin", "bin_low", "bin_high", "n_values",
        (F.col("n_values") / (F.col("n_total") * F.col("width"))).alias("density"),
        "normal_low", "normal_high", "unit")


def lab_density(labs: DataFrame, tests: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density curves of the chosen tests."""
    vals = labs.where(F.col("test_value").isNotNull()) \
        .join(tests.select("test_name"), "test_name", "left_semi") \
        .select("test_name", "test_value")
    return gaussian_kde(vals, "test_value", ["test_name"], points)


def high_risk_histograms(cohort: DataFrame, max_bins: int = 100) -> DataFrame:
    """Histograms of the cohort's max HbA1c and pathogenic variant counts.

    HbA1c uses max(5, m div 3) bins and counts max(5, largest count) bins,
    both capped at `max_bins`; m is the cohort size, repeated on every row.
    """
    m = cohort.select(F.count(F.lit(1))).scalar()
    long = cohort.select(F.inline(F.array(
        F.struct(F.lit("max_hba1c").alias("measure"),
                 F.col("max_hba1c").cast("double").alias("value")),
        F.struct(F.lit("pathogenic_variant_count").alias("measure"),
                 F.col("pathogenic_variant_count").cast("double").alias("value")))))
    bins = F.least(F.lit(max_bins), F.when(
        F.col("measure") == "max_hba1c", F.greatest(F.lit(5), F.floor(F.col("_n") / 3)))
        .otherwise(F.greatest(F.lit(5), F.ceil(F.col("_max")))))
    h = histogram(long, "value", bins, ["measure"])
    return h.select("measure", "bin", "bin_low", "bin_high",
                    F.col("n_values").alias("patients"), m.alias("cohort_size"))
