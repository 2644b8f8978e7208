WITH ev AS (
  SELECT DISTINCT c.subject_id AS person_id, c.cohort_start_date AS start_date, c.cohort_end_date AS end_date,
         op.observation_period_start_date AS op_start, op.observation_period_end_date AS op_end
  FROM cohort c JOIN observation_period op ON op.person_id = c.subject_id
   AND c.cohort_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date
  WHERE c.cohort_definition_id = 101
)
SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY start_date, end_date, op_start, op_end) AS BIGINT) AS event_id,
       start_date, end_date, op_start, op_end
FROM ev
