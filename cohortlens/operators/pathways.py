"""Event-sequence ("treatment pathway") analysis.

The chain is target_period_events -> collapse_close_dates -> pathway_eras ->
timeline_segments (split periods + combinations) -> drop_repeats -> pathway_events.
Each step first reduces a subject's rows to one per calendar day, map-side, so the
windows that order a timeline stay small for subjects with very long histories. All of
them share the partitioning by subject. ``keys`` names the columns of a timeline: the
subject, and the target cohort where one run covers several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import bit_positions, bit_value, clean_label

N_STEPS = 10
STEP_COLS = [f"step_{i}" for i in range(1, N_STEPS + 1)]
SUBJECT = ["subject_id"]


# ------------------------------------------------------------------ event cohort index


def event_cohort_index(cohort_definition: DataFrame, source: str, label_prefix: str) -> DataFrame:
    """Bit position per event cohort of ``source``, in list order (then id).

    Returns (cohort_definition_id, cohort_index, powered_index, label). The
    definitions table is a small settings table, so one ordered window over it
    is fine.
    """
    defs = cohort_definition.where((F.col("source") == source) & (F.col("cohort_type") == 1))
    w = Window.orderBy("list_order", "cohort_definition_id")
    idx = (F.row_number().over(w) - 1).cast("int")
    return defs.select(
        F.col("cohort_definition_id").cast("int"),
        idx.alias("cohort_index"),
        clean_label("cohort_name", label_prefix).alias("label"),
    ).select(
        "cohort_definition_id", "cohort_index", bit_value("cohort_index").alias("powered_index"), "label"
    )


def index_members(index_map: DataFrame) -> DataFrame:
    """One row holding the index map as an array of structs sorted by bit position."""
    return index_map.agg(
        F.sort_array(
            F.collect_list(
                F.struct("cohort_index", "powered_index", "cohort_definition_id", "label")
            )
        ).alias("members")
    )


def combo_members(combo: Column, members: Column) -> Column:
    """Members of a combination id, in ascending bit order."""
    return F.filter(members, lambda m: combo.bitwiseAND(m["powered_index"]) != 0)


def combo_label(combo: Column, members: Column) -> Column:
    """'A+B' name of a combination id from the member labels."""
    return F.array_join(F.transform(combo_members(combo, members), lambda m: m["label"]), "+")


def combo_names(index_map: DataFrame) -> DataFrame:
    """Every non-empty subset of the indexed cohorts: (combo_id, id_combos, combo_name)."""
    # the index map is a settings table with one row per event cohort
    combos = index_map.sparkSession.range(1, 1 << index_map.count()).withColumnRenamed("id", "combo_id")
    named = combos.crossJoin(F.broadcast(index_members(index_map)))
    chosen = combo_members(F.col("combo_id"), F.col("members"))
    return named.select(
        "combo_id",
        F.array_join(F.transform(chosen, lambda m: m["powered_index"].cast("string")), "+").alias("id_combos"),
        F.array_join(F.transform(chosen, lambda m: m["label"]), "+").alias("combo_name"),
    )


# ------------------------------------------------------------------ events in the target period


def target_episodes(cohort: DataFrame, target_id: int) -> DataFrame:
    """(subject_id, target_start, target_end) of one target cohort."""
    return cohort.where(F.col("cohort_definition_id") == target_id).select(
        "subject_id", F.col("cohort_start_date").alias("target_start"), F.col("cohort_end_date").alias("target_end")
    )


def target_period_events(targets: DataFrame, cohort: DataFrame, index_map: DataFrame) -> DataFrame:
    """Event cohort episodes that start within a target episode of the same subject.

    ``targets`` has subject_id, target_start, target_end and any further key columns.
    One row per (target row, event row) pair; event_end is made half-open (+1 day).
    Adds (cohort_index, event_start, event_end).
    """
    events = cohort.join(index_map.select("cohort_definition_id", "cohort_index"), "cohort_definition_id").select(
        "subject_id",
        "cohort_index",
        F.col("cohort_start_date").alias("event_start"),
        F.date_add("cohort_end_date", 1).alias("event_end"),
    )
    return targets.join(events, "subject_id").where(
        F.col("event_start").between(F.col("target_start"), F.col("target_end"))
    ).select(*targets.columns, "cohort_index", "event_start", "event_end")


def collapse_close_dates(events: DataFrame, window_days: int, keys: list[str] = SUBJECT) -> DataFrame:
    """Snap each subject's event dates that lie within ``window_days`` of the previous one.

    Distinct start and end dates of a subject are chained: a date less than
    ``window_days`` after the previous distinct date joins its group, and every
    date maps to the first date of its group. Rows whose dates become equal get
    end = start + 1 day. Row count is unchanged; window 0 returns the input.
    """
    if window_days <= 0:
        return events
    dates = events.select(*keys, F.explode(F.array("event_start", "event_end")).alias("date")).distinct()
    timeline = Window.partitionBy(*keys).orderBy("date")
    near = F.datediff("date", F.lag("date").over(timeline)) < window_days
    mapped = dates.withColumn("_opens", F.when(near, None).otherwise(F.col("date"))).select(
        *keys, "date", F.max("_opens").over(timeline).alias("mapped")
    )
    starts = mapped.select(*keys, F.col("date").alias("event_start"), F.col("mapped").alias("_start"))
    ends = mapped.select(*keys, F.col("date").alias("event_end"), F.col("mapped").alias("_end"))
    same_day = F.col("_start") == F.col("_end")
    kept = [c for c in events.columns if c not in ("event_start", "event_end")]
    return events.join(starts, [*keys, "event_start"]).join(ends, [*keys, "event_end"]).select(
        *kept,
        F.col("_start").alias("event_start"),
        F.when(same_day, F.date_add("_start", 1)).otherwise(F.col("_end")).alias("event_end"),
    )


def pathway_eras(events: DataFrame, keys: list[str] = SUBJECT) -> DataFrame:
    """Eras per (subject, cohort_index) with ends sorted before starts on the same date.

    Boundaries are counted per date: an era closes at an end date after which no
    interval is open (starts strictly before it minus ends up to it is zero);
    every start goes to the earliest closing date on or after it; one era per
    closing date that received a start, from its earliest start. Touching
    half-open intervals [1,5) and [5,9) therefore give only [1,5).
    Returns (*keys, cohort_index, era_start, era_end).
    """
    keys = [*keys, "cohort_index"]
    bounds = F.array(
        F.struct(F.col("event_start").alias("date"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("event_end").alias("date"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    days = events.select(*keys, F.inline(bounds)).groupBy(*keys, "date").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    timeline = Window.partitionBy(*keys).orderBy("date")
    still_open = F.sum(F.col("starts") - F.col("ends")).over(timeline) - F.col("starts")
    closed = days.withColumn("_closes", F.when((F.col("ends") > 0) & (still_open == 0), F.col("date")))
    ahead = timeline.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        closed.withColumn("era_end", F.min("_closes").over(ahead))
        .where((F.col("starts") > 0) & F.col("era_end").isNotNull())
        .groupBy(*keys, "era_end")
        .agg(F.min("date").alias("era_start"))
        .select(*keys, "era_start", "era_end")
    )


def timeline_segments(eras: DataFrame, keys: list[str] = SUBJECT) -> DataFrame:
    """Cut each subject's timeline at every era boundary and encode the active cohorts.

    Eras of one (subject, cohort) never overlap, so the set of active cohorts at a
    boundary is the running sum of +2^index at era starts and -2^index at era
    ends. Segments run from a boundary to the next; segments without an active
    era are left out. Returns (*keys, segment_start, segment_end, combo_id).
    """
    member = bit_value("cohort_index")
    changes = F.array(
        F.struct(F.col("era_start").alias("segment_start"), member.alias("change")),
        F.struct(F.col("era_end").alias("segment_start"), (-member).alias("change")),
    )
    days = eras.select(*keys, F.inline(changes)).groupBy(*keys, "segment_start").agg(F.sum("change").alias("change"))
    timeline = Window.partitionBy(*keys).orderBy("segment_start")
    return days.select(
        *keys,
        "segment_start",
        F.lead("segment_start").over(timeline).alias("segment_end"),
        F.sum("change").over(timeline).alias("combo_id"),
    ).where((F.col("combo_id") != 0) & F.col("segment_end").isNotNull())


def split_periods(segments: DataFrame) -> DataFrame:
    """One row per (segment, active cohort index) of ``timeline_segments``."""
    return segments.select(
        "subject_id", "segment_start", "segment_end",
        F.explode(bit_positions("combo_id")).alias("cohort_index"),
    )


def drop_repeats(combos: DataFrame, allow_repeats: bool, keys: list[str] = SUBJECT) -> DataFrame:
    """Drop a segment equal to its predecessor and, without repeats, any later recurrence.

    Both flags are computed on the full sequence before dropping; kept rows are
    numbered 1..n by segment start. Returns (*keys, ordinal, combo_id,
    segment_start, segment_end).
    """
    timeline = Window.partitionBy(*keys).orderBy("segment_start")
    repeats = F.coalesce(F.lag("combo_id").over(timeline) == F.col("combo_id"), F.lit(False))
    if not allow_repeats:
        repeats = repeats | (F.row_number().over(Window.partitionBy(*keys, "combo_id").orderBy("segment_start")) > 1)
    kept = combos.withColumn("_repeats", repeats).where(~F.col("_repeats"))
    return kept.select(
        *keys, F.row_number().over(timeline).alias("ordinal"), "combo_id", "segment_start", "segment_end"
    )


def transitions(numbered: DataFrame) -> DataFrame:
    """How many subjects move from one combination to the next, and how long each move takes.

    0 stands for no step: every subject starts from it and ends in it. ``numbered`` holds
    each combination of a subject once.
    """
    timeline = Window.partitionBy("subject_id").orderBy("ordinal")
    following = F.lead("combo_id").over(timeline)
    days = F.datediff(F.lead("segment_start").over(timeline), "segment_start")
    onward = numbered.select(
        F.col("combo_id").alias("from_combo_id"), F.coalesce(following, F.lit(0)).alias("to_combo_id"), days.alias("days")
    )
    entered = numbered.where("ordinal = 1").select(
        F.lit(0).cast("bigint").alias("from_combo_id"), F.col("combo_id").alias("to_combo_id"),
        F.lit(None).cast("int").alias("days"),
    )
    counts = onward.unionByName(entered).groupBy("from_combo_id", "to_combo_id").agg(
        F.count("*").alias("subject_count"),
        F.avg("days").alias("mean_days"),
        F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("median_days"),
    )
    leaving = F.sum("subject_count").over(Window.partitionBy("from_combo_id"))
    return counts.select(
        "from_combo_id", "to_combo_id", "subject_count", (F.col("subject_count") / leaving).alias("share"),
        "mean_days", "median_days",
    )


def pathway_events(numbered: DataFrame, target_id: int | None, max_depth: int | None) -> DataFrame:
    """Numbered steps up to ``max_depth`` (None keeps all) for one target cohort, or for those of the rows."""
    rows = numbered if max_depth is None else numbered.where(F.col("ordinal") <= max_depth)
    target = F.col("target_cohort_id") if target_id is None else F.lit(target_id).cast("int")
    return rows.select(
        target.alias("target_cohort_id"),
        "subject_id",
        "ordinal",
        "combo_id",
        F.col("segment_start").alias("cohort_start_date"),
        F.col("segment_end").alias("cohort_end_date"),
    )


def pathway_stats(cohort: DataFrame, events: DataFrame, target_id: int) -> DataFrame:
    """Rows of the target cohort and distinct subjects with at least one step."""
    targets = cohort.where(F.col("cohort_definition_id") == target_id).agg(
        F.count(F.lit(1)).alias("target_cohort_count")
    )
    with_path = events.agg(F.count_distinct("subject_id").alias("pathways_count"))
    return targets.crossJoin(with_path).select(
        F.lit(target_id).cast("int").alias("target_cohort_id"),
        F.col("target_cohort_count").cast("bigint"),
        F.col("pathways_count").cast("bigint"),
    )


# ------------------------------------------------------------------ paths


def _steps_per_subject(events: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    aggs = [F.max(F.when(F.col("ordinal") == i, F.col("combo_id"))).alias(f"step_{i}") for i in range(1, N_STEPS + 1)]
    return events.groupBy("subject_id").agg(*aggs, *(extra or []))


def pathway_paths(events: DataFrame, target_id: int) -> DataFrame:
    """Subjects per distinct tuple of the first ten steps (missing steps are null)."""
    per_subject = _steps_per_subject(events)
    paths = per_subject.groupBy(*STEP_COLS).agg(F.count(F.lit(1)).alias("count_value"))
    return paths.select(F.lit(target_id).cast("int").alias("target_cohort_id"), *STEP_COLS, "count_value")


def age_group_label(age: Column) -> Column:
    return (
        F.when(age < 50, F.lit("Age group: 50 or younger"))
        .when(age <= 75, F.lit("Age group: 50-75"))
        .when(age > 75, F.lit("Age group: 75 or older"))
    )


def pathway_paths_stratified(events: DataFrame, person: DataFrame, target_id: int) -> DataFrame:
    """Subjects per (year, age group, step tuple); year and age group of the last step.

    Year and age group come from each step's start date; per subject the largest
    year and the largest age-group label are kept. Subjects without a birth year
    vanish.
    """
    people = person.select(F.col("person_id").alias("subject_id"), "year_of_birth")
    ev = events.join(people, "subject_id", "left")
    year = F.year("cohort_start_date")
    group = age_group_label(year - F.col("year_of_birth"))
    ev = ev.withColumn("_year", year).withColumn("_group", group)
    per_subject = _steps_per_subject(
        ev,
        [
            F.max(F.when(F.col("_group").isNotNull(), F.col("_year"))).alias("year"),
            F.max("_group").alias("age_group"),
        ],
    ).where(F.col("age_group").isNotNull())
    paths = per_subject.groupBy("year", "age_group", *STEP_COLS).agg(F.count(F.lit(1)).alias("count_value"))
    return paths.select(
        F.lit(target_id).cast("int").alias("target_cohort_id"), F.col("year").cast("int"), "age_group",
        *STEP_COLS, "count_value",
    )
