"""Baseline covariates of a cohort and their summaries (characterisation).

Covariate ids follow one rule: binary covariates end in 003 (age group, id =
(age div 5) * 1000 + 3), 006 (index year), 007 (index month), 102/103
(condition concept in days -365..-1 / -30..-1 before index, id = concept * 1000 +
suffix) and 402/403 (drug concept, same windows). Continuous covariates are
1002 age, 1008 / 1009 observation days before / after index, 1010 days in
cohort, 1041 distinct drug concepts in the prior year.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import observation_periods
from cohortlens.operators.distributions import COVARIATE_PERCENTILES, sample_sd, weighted_summary

BINARY_SUFFIXES = [3, 6, 7, 102, 103, 402, 403]
CONCEPT_SUFFIXES = [102, 103, 402, 403]
CONTINUOUS_NAMES = [
    (1002, "age in years"),
    (1008, "observation time prior to index"),
    (1009, "observation time after index"),
    (1010, "time in cohort"),
    (1041, "distinct drugs in prior year"),
]
# (suffix, domain, window text, time_id, start_day, end_day) of concept covariates
CONCEPT_WINDOWS = [
    (102, "condition", "-365 through -1", 1, -365, -1),
    (103, "condition", "-30 through -1", 2, -30, -1),
    (402, "drug", "-365 through -1", 1, -365, -1),
    (403, "drug", "-30 through -1", 2, -30, -1),
]
# reports hide binary covariates present in fewer subjects than this
MIN_REPORT_COUNT = 5


def cohort_subjects(cohort: DataFrame, cohort_definition_id: int) -> DataFrame:
    """Distinct subjects with index = earliest start and end = latest end of rows starting then."""
    rows = cohort.where(F.col("cohort_definition_id") == cohort_definition_id)
    first = rows.groupBy("subject_id").agg(
        F.min(F.struct(F.col("cohort_start_date"), (-F.unix_date("cohort_end_date")).alias("neg_end"))).alias("m")
    )
    return first.select(
        "subject_id",
        F.col("m.cohort_start_date").alias("index_date"),
        F.date_from_unix_date(-F.col("m.neg_end")).alias("end_date"),
    )


# current records of a table (name, columns read, choice of rows), see ``Cdm.current_among``
CurrentAmong = Callable[[str, list[str], Callable[[DataFrame], DataFrame]], DataFrame]


def _concept_rows(subjects: DataFrame, current_among: CurrentAmong, table: str, concept_col: str, start_col: str,
                  suffix_year: int, suffix_month: int) -> DataFrame:
    """Concept covariates from the current records in the year before each index date.

    Rows are first matched to the index window of their person (a filter on the row's own
    values), so the full-width rows of the table are shuffled once at most, by person.
    """
    s = subjects.select("subject_id", "index_date")

    def before_index(records: DataFrame) -> DataFrame:
        day = F.col(start_col)
        inside = day.between(F.date_sub("index_date", 365), F.date_sub("index_date", 1))
        return records.join(s, records["person_id"] == s["subject_id"]).where(inside)

    current = current_among(table, ["person_id", concept_col, start_col], before_index).select(
        "subject_id", "index_date", F.col(concept_col).alias("concept"), F.col(start_col).alias("d")
    )
    in_month = F.col("d") >= F.date_sub(F.col("index_date"), 30)
    hits = current.select(
        "subject_id", F.col("concept"), in_month.alias("recent")
    ).groupBy("subject_id", "concept").agg(F.max("recent").alias("recent"))
    year = hits.select("subject_id", (F.col("concept") * 1000 + suffix_year).alias("covariate_id"))
    month = hits.where("recent").select("subject_id", (F.col("concept") * 1000 + suffix_month).alias("covariate_id"))
    return year.unionByName(month)


def build_covariates(
    cohort: DataFrame,
    cohort_definition_id: int,
    person: DataFrame,
    observation_period: DataFrame,
    current_among: CurrentAmong,
) -> DataFrame:
    """(subject_id, covariate_id, covariate_value) for every subject of the cohort.

    ``current_among`` gives the current records of a clinical table, see ``Cdm.current_among``.
    """
    subjects = cohort_subjects(cohort, cohort_definition_id)
    people = person.select(F.col("person_id").alias("subject_id"), "year_of_birth")
    base = subjects.join(people, "subject_id", "left")
    age = F.year("index_date") - F.col("year_of_birth")

    one = F.lit(1.0)
    demo = base.select(
        "subject_id",
        F.explode(
            F.filter(
                F.array(
                    F.when(age.isNotNull(), F.floor(age / 5) * 1000 + 3),
                    F.year("index_date").cast("bigint") * 1000 + 6,
                    F.month("index_date").cast("bigint") * 1000 + 7,
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("covariate_id"),
    ).withColumn("covariate_value", one)

    cond = _concept_rows(subjects, current_among, "condition_occurrence", "condition_concept_id",
                         "condition_start_date", 102, 103)
    drug = _concept_rows(subjects, current_among, "drug_exposure", "drug_concept_id",
                         "drug_exposure_start_date", 402, 403)
    concepts = cond.unionByName(drug).withColumn("covariate_value", one)

    op = observation_periods(observation_period).withColumnRenamed("person_id", "subject_id")
    period = (
        subjects.join(op, "subject_id")
        .where(F.col("index_date").between(F.col("op_start"), F.col("op_end")))
        .groupBy("subject_id")
        .agg(F.min(F.struct("op_start", "op_end")).alias("p"))
    )
    n_drugs = drug.where(F.col("covariate_id") % 1000 == 402).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    cont_base = base.join(period, "subject_id", "left").join(n_drugs, "subject_id", "left")

    def c(cid: int, v: Column) -> Column:
        return F.when(v.isNotNull(), F.struct(F.lit(cid).cast("bigint").alias("id"), v.cast("double").alias("v")))

    cont = cont_base.select(
        "subject_id",
        F.explode(
            F.filter(
                F.array(
                    c(1002, age),
                    c(1008, F.datediff("index_date", F.col("p.op_start"))),
                    c(1009, F.datediff(F.col("p.op_end"), "index_date")),
                    c(1010, F.datediff("end_date", "index_date")),
                    c(1041, F.coalesce("n", F.lit(0))),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("x"),
    ).select("subject_id", F.col("x.id").alias("covariate_id"), F.col("x.v").alias("covariate_value"))

    return demo.select("subject_id", F.col("covariate_id").cast("bigint"), "covariate_value").unionByName(
        concepts.select("subject_id", F.col("covariate_id").cast("bigint"), "covariate_value")
    ).unionByName(cont)


def _suffix(col: str = "covariate_id") -> Column:
    return F.col(col) % 1000


def population_size(covariates: DataFrame) -> DataFrame:
    return covariates.agg(F.count_distinct("subject_id").alias("n"))


def binary_summary(covariates: DataFrame) -> DataFrame:
    """Per binary covariate: subjects with it, share of the population and the study's sd formula."""
    n = population_size(covariates)
    sums = (
        covariates.where(_suffix().isin(BINARY_SUFFIXES))
        .groupBy("covariate_id")
        .agg(F.count(F.lit(1)).alias("sum_value"))
    )
    df = sums.crossJoin(n)  # n is a one-row aggregate
    nn = F.col("n").cast("double")
    s = F.col("sum_value").cast("double")
    return df.select(
        "covariate_id",
        F.col("sum_value").cast("bigint"),
        (s / nn).alias("mean_value"),
        F.sqrt((nn * s + s) / (nn * nn)).alias("sd"),
        F.col("n").cast("bigint"),
    )


def continuous_summary(covariates: DataFrame) -> DataFrame:
    """Per continuous covariate: count, mean, sample sd, min, percentiles, max."""
    ids = [cid for cid, _ in CONTINUOUS_NAMES]
    rows = covariates.where(F.col("covariate_id").isin(ids))
    counts = rows.groupBy("covariate_id", "covariate_value").agg(F.count(F.lit(1)).alias("_n"))
    s = weighted_summary(counts, ["covariate_id"], "covariate_value", "_n", COVARIATE_PERCENTILES)
    return s.select(
        "covariate_id",
        F.col("total").cast("bigint").alias("count_value"),
        (F.col("s1") / F.col("total")).alias("mean"),
        sample_sd(F.col("total"), F.col("s1"), F.col("s2")).alias("sd"),
        F.col("min_value").cast("double"),
        *[F.col(name).cast("double") for name, _ in COVARIATE_PERCENTILES],
        F.col("max_value").cast("double"),
    )


def binary_names(binary: DataFrame, concept: DataFrame) -> DataFrame:
    """Readable names of binary covariate ids."""
    cid = F.col("covariate_id")
    code = F.call_function("div", cid, F.lit(1000))
    names = concept.select(F.col("concept_id").alias("_concept"), "concept_name")
    df = binary.withColumn("_concept", F.when(_suffix().isin(CONCEPT_SUFFIXES), code)).join(
        names, "_concept", "left"
    )
    window_text = F.lit(None).cast("string")
    for suffix, domain, text, *_ in CONCEPT_WINDOWS:
        window_text = F.when(_suffix() == suffix, F.lit(f"{domain} {text} days relative to index: ")).otherwise(window_text)
    a = code * 5
    name = (
        F.when(_suffix() == 3, F.concat(F.lit("age group: "), a.cast("string"), F.lit("-"), (a + 4).cast("string")))
        .when(_suffix() == 6, F.concat(F.lit("index year: "), code.cast("string")))
        .when(_suffix() == 7, F.concat(F.lit("index month: "), code.cast("string")))
        .otherwise(F.concat(window_text, F.col("concept_name")))
    )
    return df.withColumn("covariate_name", name).drop("_concept", "concept_name")


def binary_report(binary: DataFrame, concept: DataFrame) -> DataFrame:
    """Binary covariates present in at least 5 subjects, as percentages with names."""
    named = binary_names(binary.where(F.col("sum_value") >= MIN_REPORT_COUNT), concept)
    return named.select(
        "covariate_id", "covariate_name", "sum_value",
        F.round(F.col("mean_value") * 100, 2).alias("proportion_pct"),
        F.round("sd", 2).alias("sd"),
    )


def continuous_report(continuous: DataFrame) -> DataFrame:
    """Continuous covariates with names and statistics rounded to 2 decimals."""
    name = F.lit(None).cast("string")
    for cid, text in CONTINUOUS_NAMES:
        name = F.when(F.col("covariate_id") == cid, F.lit(text)).otherwise(name)
    stats = ["mean", "sd", "min_value", *[n for n, _ in COVARIATE_PERCENTILES], "max_value"]
    return continuous.select(
        "covariate_id", name.alias("covariate_name"), "count_value", *[F.round(s, 2).alias(s) for s in stats]
    )


def temporal_summary(covariates: DataFrame) -> DataFrame:
    """Concept covariates per time window before index, kept when at least 5 subjects have them."""
    n = population_size(covariates)
    rows = covariates.where(_suffix().isin(CONCEPT_SUFFIXES))
    sums = rows.groupBy("covariate_id").agg(F.count(F.lit(1)).alias("sum_value")).where(
        F.col("sum_value") >= MIN_REPORT_COUNT
    )
    time_id = F.lit(None).cast("int")
    start_day = F.lit(None).cast("int")
    end_day = F.lit(None).cast("int")
    for suffix, _, _, tid, lo, hi in CONCEPT_WINDOWS:
        hit = _suffix() == suffix
        time_id = F.when(hit, F.lit(tid)).otherwise(time_id)
        start_day = F.when(hit, F.lit(lo)).otherwise(start_day)
        end_day = F.when(hit, F.lit(hi)).otherwise(end_day)
    return sums.crossJoin(n).select(
        "covariate_id", time_id.alias("time_id"), start_day.alias("start_day"), end_day.alias("end_day"),
        F.col("sum_value").cast("bigint"),
        (F.col("sum_value") / F.col("n")).alias("mean_value"),
    )


def table_one(binary_rep: DataFrame, continuous_rep: DataFrame) -> DataFrame:
    """One baseline table: binary rows (count, %) and continuous rows (count, mean)."""
    b = binary_rep.select(
        "covariate_id", "covariate_name", F.lit("binary").alias("kind"),
        F.col("sum_value").cast("bigint").alias("count_value"), F.col("proportion_pct").alias("value"), "sd",
    )
    c = continuous_rep.select(
        "covariate_id", "covariate_name", F.lit("continuous").alias("kind"),
        F.col("count_value").cast("bigint"), F.col("mean").alias("value"), "sd",
    )
    return b.unionByName(c)


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two baseline tables side by side: every covariate that either shows, and the change of its value."""
    keys = ["covariate_id", "covariate_name", "kind"]

    def of(table: DataFrame, build: str) -> DataFrame:
        return table.select(*keys, F.col("count_value").alias(f"{build}_count"), F.col("value").alias(f"{build}_value"))

    # a name may be missing, so it does not serve as a key
    both = of(old, "old").join(of(new, "new").withColumnsRenamed({k: f"_{k}" for k in keys}), F.col("covariate_id") == F.col("_covariate_id"), "full")
    return both.select(
        *(F.coalesce(k, f"_{k}").alias(k) for k in keys), "old_count", "new_count", "old_value", "new_value",
        (F.col("new_value") - F.col("old_value")).alias("change"),
    )
