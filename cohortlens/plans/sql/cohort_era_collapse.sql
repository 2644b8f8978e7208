WITH flagged AS (
  SELECT cohort_definition_id, subject_id, cohort_start_date AS s, cohort_end_date AS e,
         CASE WHEN cohort_start_date <= max(cohort_end_date) OVER (
                PARTITION BY cohort_definition_id, subject_id ORDER BY cohort_start_date, cohort_end_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_era
  FROM cohort
),
grouped AS (
  SELECT *, sum(new_era) OVER (PARTITION BY cohort_definition_id, subject_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g
  FROM flagged
)
SELECT cohort_definition_id, subject_id, min(s) AS era_start_date, max(e) AS era_end_date
FROM grouped GROUP BY cohort_definition_id, subject_id, g
