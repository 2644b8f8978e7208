"""Which conditions follow which."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.distributions import weighted_summary


def trajectories(first: DataFrame, concept: DataFrame, horizon_days: int, min_persons: int) -> DataFrame:
    """Ordered pairs of concepts that at least ``min_persons`` persons follow within ``horizon_days``.

    ``first`` has person_id, concept_id and first_date, one row per person and concept. Rare
    concepts can't be in a pair and are dropped first. A person's pairs are counted where they
    arise, so what is shuffled is one row per pair and number of days, not per person.
    """
    persons = first.agg(F.count_distinct("person_id").alias("persons"))  # one row
    frequency = first.groupBy("concept_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_persons)
    common = first.join(frequency, "concept_id", "left_semi")
    a = common.select("person_id", F.col("concept_id").alias("first_concept_id"), F.col("first_date").alias("a_date"))
    b = common.select("person_id", F.col("concept_id").alias("second_concept_id"), F.col("first_date").alias("b_date"))
    lag = F.datediff("b_date", "a_date")
    pair = ["first_concept_id", "second_concept_id"]
    lags = (
        a.join(b, "person_id")
        .where(F.col(pair[0]) != F.col(pair[1]))
        .groupBy(*pair, F.when(lag.between(1, horizon_days), lag).alias("days"))
        .agg(F.count("*").alias("n"))
    )
    both = lags.groupBy(*pair).agg(F.sum("n").alias("both_count"), F.sum(F.when(F.col("days").isNotNull(), F.col("n"))).alias("person_count"))
    both = both.where(F.col("person_count") >= min_persons)
    median = weighted_summary(lags.where("days is not null"), pair, "days", "n", [("median_days", 50)]).select(*pair, "median_days")

    def described(side: str) -> DataFrame:
        names = concept.select("concept_id", "concept_name")
        return frequency.join(names, "concept_id", "left").select(
            F.col("concept_id").alias(f"{side}_concept_id"), F.col("concept_name").alias(f"{side}_name"), F.col("n").alias(f"{side}_n")
        )

    pairs = both.join(median, pair).join(described("first"), pair[0]).join(described("second"), pair[1])
    return pairs.crossJoin(F.broadcast(persons)).select(
        *pair, "first_name", "second_name", "person_count", "median_days", "both_count",
        (F.col("person_count") / F.col("both_count")).alias("order_share"),
        (F.col("both_count") * F.col("persons") / (F.col("first_n") * F.col("second_n"))).alias("lift"),
    )
