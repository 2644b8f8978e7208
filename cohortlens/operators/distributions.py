"""Distribution summaries (count, mean, spread, discrete percentiles) per group.

Values are first reduced to value counts per group (a map-side combined
aggregate), so work after the shuffle is bounded by the number of distinct
values (days at risk, ages), not by the number of persons. A percentile is the
smallest value v whose cumulative count reaches the fraction of the total,
compared in exact integers: ``cum * 100 >= N * total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.incidence import ALL_STRATUM

# size of a stored quantile sketch: ranks are off by about 0.2 % of the total
SKETCH_SIZE = 1600

TAR_PERCENTILES = [("p5_value", 5), ("p10_value", 10), ("p25_value", 25), ("median_value", 50),
                   ("p75_value", 75), ("p90_value", 90), ("p95_value", 95)]
COVARIATE_PERCENTILES = [("p10_value", 10), ("p25_value", 25), ("median_value", 50),
                         ("p75_value", 75), ("p90_value", 90)]


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def weighted_summary(
    value_counts: DataFrame, keys: list[str], value: str, weight: str, percentiles: list[tuple[str, int]]
) -> DataFrame:
    """Exact summary of a weighted value table per ``keys``.

    Returns keys + total, s1 (sum of values), s2 (sum of squares), min_value,
    max_value and one column per percentile. Rows per group are distinct values,
    which are bounded by the value range, so one ordered window per group is safe.
    """
    w = Window.partitionBy(*keys).orderBy("_v")
    df = value_counts.select(
        *keys, F.col(value).alias("_v"), F.col(weight).cast("bigint").alias("_w"),
    ).select(
        "*",
        F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_w").over(Window.partitionBy(*keys)).alias("_total"),
    )
    aggs = [
        F.first("_total").alias("total"),
        F.sum(F.col("_w") * F.col("_v")).alias("s1"),
        F.sum(F.col("_w") * F.col("_v") * F.col("_v")).alias("s2"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
    ]
    for name, n in percentiles:
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * n, F.col("_v"))).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def sample_sd(total: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares; 0 for a single value.

    The numerator n*s2 - s1^2 is computed exactly in decimal arithmetic.
    """
    num = total.cast("decimal(38,0)") * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    var = num.cast("double") / (total.cast("double") * (total.cast("double") - 1))
    return F.when(total <= 1, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))


def rounded_mean(total: Column, s1: Column) -> Column:
    """s1 / total rounded half-up to a whole number, exactly (values are non-negative)."""
    return _int_div(s1 * 2 + total, total * 2).cast("double")


def time_distribution(
    strata_rows: DataFrame, dist_type: str, cases_only: bool = False, double_all: bool = True
) -> DataFrame:
    """Distribution of time_at_risk per (pair, stratum) from ``assign_strata`` rows.

    With ``double_all`` the 'All' stratum counts every value twice, as the study's
    reports do (mean and percentiles are unchanged; total doubles).
    """
    rows = strata_rows.where(F.col("is_case") == 1) if cases_only else strata_rows
    keys = ["target_id", "outcome_id", "strata_sequence", "strata_name"]
    counts = rows.groupBy(*keys, "time_at_risk").agg(F.count(F.lit(1)).alias("_n"))
    if double_all:
        counts = counts.withColumn(
            "_n", F.when(F.col("strata_sequence") == ALL_STRATUM, F.col("_n") * 2).otherwise(F.col("_n"))
        )
    s = weighted_summary(counts, keys, "time_at_risk", "_n", TAR_PERCENTILES)
    return s.select(
        F.col("target_id").cast("int"), F.col("outcome_id").cast("int"), F.col("strata_sequence").cast("int"),
        "strata_name",
        F.lit(dist_type).alias("dist_type"),
        F.col("total").cast("bigint"),
        rounded_mean(F.col("total"), F.col("s1")).alias("avg_value"),
        F.round(sample_sd(F.col("total"), F.col("s1"), F.col("s2")), 0).alias("std_dev"),
        F.col("min_value").cast("int"),
        *[F.col(name).cast("int") for name, _ in TAR_PERCENTILES[:3]],
        F.col("median_value").cast("int"),
        *[F.col(name).cast("int") for name, _ in TAR_PERCENTILES[4:]],
        F.col("max_value").cast("int"),
    )


def time_distribution_approx(strata_rows: DataFrame, accuracy: int = 10_000, double_all: bool = True) -> DataFrame:
    """As ``time_distribution`` with approximate percentiles (rank error about 1/accuracy).

    Count, mean, spread, minimum and maximum stay exact (value counts); the
    percentiles come from ``percentile_approx``, a mergeable sketch. Doubling the
    'All' stratum does not move percentiles, so the sketch reads each value once.
    """
    keys = ["target_id", "outcome_id", "strata_sequence"]
    counts = strata_rows.groupBy(*keys, "time_at_risk").agg(F.count(F.lit(1)).alias("_n"))
    if double_all:
        counts = counts.withColumn(
            "_n", F.when(F.col("strata_sequence") == ALL_STRATUM, F.col("_n") * 2).otherwise(F.col("_n"))
        )
    exact = counts.groupBy(*keys).agg(
        F.sum("_n").alias("total"),
        F.sum(F.col("_n") * F.col("time_at_risk")).alias("s1"),
        F.sum(F.col("_n") * F.col("time_at_risk") * F.col("time_at_risk")).alias("s2"),
        F.min("time_at_risk").alias("min_value"),
        F.max("time_at_risk").alias("max_value"),
    )
    fractions = [n / 100.0 for _, n in TAR_PERCENTILES]
    approx = strata_rows.groupBy(*keys).agg(
        F.percentile_approx("time_at_risk", fractions, accuracy).alias("_p")
    )
    res = exact.join(approx, keys)
    return res.select(
        F.col("target_id").cast("int"), F.col("outcome_id").cast("int"), F.col("strata_sequence").cast("int"),
        F.col("total").cast("bigint"),
        rounded_mean(F.col("total"), F.col("s1")).alias("avg_value"),
        F.round(sample_sd(F.col("total"), F.col("s1"), F.col("s2")), 0).alias("std_dev"),
        F.col("min_value").cast("int"),
        *[F.col("_p")[i].cast("int").alias(name) for i, (name, _) in enumerate(TAR_PERCENTILES)],
        F.col("max_value").cast("int"),
    )


# ------------------------------------------------------------------ summaries that combine


def mergeable_summary(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One summary per ``keys`` from which those of larger groups follow without the rows.

    Returns keys, total, value_sum, min_value, max_value and a quantile sketch of ``value``.
    """
    number = F.col(value).cast("bigint")
    return values.groupBy(*keys).agg(
        F.count(value).alias("total"), F.sum(number).alias("value_sum"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), F.kll_sketch_agg_bigint(number, SKETCH_SIZE).alias("sketch"),
    )


def combined_summary(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Distribution per ``keys`` over the values of all its summaries.

    total, avg_value, min_value and max_value are exact. A percentile is one of the values,
    whose rank is off by less than 1 % of the total.
    """
    merged = summaries.groupBy(*keys).agg(
        F.sum("total").alias("total"), (F.sum("value_sum") / F.sum("total")).alias("avg_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    percentiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(n / 100)).cast("int").alias(name) for name, n in COVARIATE_PERCENTILES
    ]
    return merged.select(*keys, "total", "avg_value", "min_value", *percentiles, "max_value")
