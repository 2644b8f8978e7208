WITH pairs AS (
  SELECT t.cohort_definition_id AS target_id, o.cohort_definition_id AS outcome_id
  FROM cohort_definition t, cohort_definition o
  WHERE t.source = 'given' AND t.cohort_type = 0 AND o.source = 'given' AND o.cohort_type = 1
),
first_out AS (
  SELECT cohort_definition_id AS outcome_id, subject_id, min(cohort_start_date) AS first_outcome
  FROM cohort GROUP BY ALL
),
pop AS (
  SELECT DISTINCT p.target_id, p.outcome_id, c.subject_id, c.cohort_start_date, c.cohort_end_date,
         c.cohort_start_date - 1 AS adjusted_start, op.observation_period_start_date AS op_start,
         op.observation_period_end_date AS op_end, fo.first_outcome
  FROM cohort c
  JOIN pairs p ON p.target_id = c.cohort_definition_id
  JOIN observation_period op ON op.person_id = c.subject_id
   AND op.observation_period_start_date <= c.cohort_start_date - 1
   AND c.cohort_start_date <= op.observation_period_end_date
  LEFT JOIN first_out fo ON fo.outcome_id = p.outcome_id AND fo.subject_id = c.subject_id
  WHERE c.cohort_end_date > c.cohort_start_date - 1
    AND (fo.first_outcome IS NULL OR fo.first_outcome > c.cohort_start_date - 1)
),
tar0 AS (
  SELECT target_id, outcome_id, subject_id, cohort_start_date,
         min(least(op_end, cohort_end_date)) AS e, min(first_outcome) AS f
  FROM pop GROUP BY ALL
),
tar AS (
  SELECT target_id, outcome_id, subject_id, cohort_start_date,
         CASE WHEN f IS NOT NULL AND f <= e THEN f ELSE e END AS follow_up_end,
         CAST(date_diff('day', cohort_start_date - 1, CASE WHEN f IS NOT NULL AND f <= e THEN f ELSE e END) AS INTEGER) AS time_at_risk,
         CASE WHEN f IS NOT NULL AND f <= e THEN 1 ELSE 0 END AS is_case
  FROM tar0
),
strata AS (
  SELECT t.*, 24 AS strata_sequence, 'All' AS strata_name FROM tar t
  UNION ALL
  SELECT t.*,
         CASE WHEN year(t.cohort_start_date) - p.year_of_birth < 50 THEN 1
              WHEN year(t.cohort_start_date) - p.year_of_birth <= 75 THEN 2 ELSE 3 END,
         CASE WHEN year(t.cohort_start_date) - p.year_of_birth < 50 THEN 'Below 50'
              WHEN year(t.cohort_start_date) - p.year_of_birth <= 75 THEN '50-75' ELSE 'Above 75' END
  FROM tar t JOIN person p ON p.person_id = t.subject_id WHERE p.year_of_birth IS NOT NULL
  UNION ALL
  SELECT t.*, 4 + year(t.cohort_start_date) - 2001, CAST(year(t.cohort_start_date) AS VARCHAR)
  FROM tar t WHERE year(t.cohort_start_date) BETWEEN 2001 AND 2019
),
dict AS (
  SELECT * FROM (VALUES (1, 'Below 50'), (2, '50-75'), (3, 'Above 75'), (24, 'All')) v(strata_sequence, strata_name)
  UNION ALL SELECT CAST(4 + y - 2001 AS INTEGER), CAST(y AS VARCHAR) FROM range(2001, 2020) r(y)
),
by_stratum AS (
  SELECT p.target_id, p.outcome_id, d.strata_sequence, d.strata_name,
         CAST(COALESCE(a.n, 0) AS BIGINT) AS person_count,
         CAST(floor(COALESCE(a.days, 0) / 365.25) AS BIGINT) AS time_at_risk,
         CAST(COALESCE(a.c, 0) AS BIGINT) AS cases
  FROM pairs p CROSS JOIN dict d
  LEFT JOIN (SELECT target_id, outcome_id, strata_sequence, count(*) AS n, sum(time_at_risk) AS days, sum(is_case) AS c
             FROM strata GROUP BY ALL) a
    ON a.target_id = p.target_id AND a.outcome_id = p.outcome_id AND a.strata_sequence = d.strata_sequence
),
rates0 AS (
  SELECT *, CASE WHEN time_at_risk <> 0 THEN cases / time_at_risk END AS r,
         CASE WHEN person_count <> 0 THEN cases / person_count END AS p
  FROM by_stratum
),
rates AS (
  SELECT target_id, outcome_id, strata_sequence, strata_name, person_count, time_at_risk, cases,
         round(r, 5) AS rate, round(r, 5) * 1000 AS rate_per_1k,
         CASE WHEN cases <> 0 AND time_at_risk <> 0 THEN round(r - 1.96 * r / sqrt(cases), 5) * 1000 END AS ir_interval_left,
         CASE WHEN cases <> 0 AND time_at_risk <> 0 THEN round(r + 1.96 * r / sqrt(cases), 5) * 1000 END AS ir_interval_right,
         round(p, 3) AS proportion, round(p, 3) * 1000 AS proportion_per_1k,
         CASE WHEN cases <> 0 AND person_count <> 0 THEN round(p - 1.96 * sqrt(p * (1 - p) / cases), 3) * 1000 END AS prop_interval_left,
         CASE WHEN cases <> 0 AND person_count <> 0 THEN round(round(p, 3) + 1.96 * sqrt(round(p, 3) * (1 - round(p, 3)) / cases), 3) * 1000 END AS prop_interval_right
  FROM rates0
),
report AS (
  SELECT r.target_id, r.outcome_id, replace(regexp_replace(replace(regexp_replace(cd.cohort_name, 'XS_', ''), '&', '('), '%', ')'), '_', ' ') AS outcome_name, r.strata_sequence, r.strata_name,
         r.person_count, r.cases,
         CASE WHEN (r.proportion_per_1k) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', r.proportion_per_1k), '0'), '.') END || ' (' || CASE WHEN (CASE WHEN r.prop_interval_left < 0 THEN 0 ELSE r.prop_interval_left END) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', CASE WHEN r.prop_interval_left < 0 THEN 0 ELSE r.prop_interval_left END), '0'), '.') END || ' , ' || CASE WHEN (r.prop_interval_right) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', r.prop_interval_right), '0'), '.') END || ')' AS proportion_text,
         r.time_at_risk,
         CASE WHEN (r.rate_per_1k) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', r.rate_per_1k), '0'), '.') END || ' (' || CASE WHEN (CASE WHEN r.ir_interval_left < 0 THEN 0 ELSE r.ir_interval_left END) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', CASE WHEN r.ir_interval_left < 0 THEN 0 ELSE r.ir_interval_left END), '0'), '.') END || ' , ' || CASE WHEN (r.ir_interval_right) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', r.ir_interval_right), '0'), '.') END || ')' AS rate_text
  FROM rates r JOIN cohort_definition cd ON cd.cohort_definition_id = r.outcome_id
)
SELECT target_id, outcome_id, subject_id, cohort_start_date, strata_sequence, strata_name FROM strata
