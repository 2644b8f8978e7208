WITH subj AS (
  SELECT subject_id, cohort_start_date AS index_date, cohort_end_date AS end_date FROM cohort
  WHERE cohort_definition_id = 101
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY cohort_start_date, cohort_end_date DESC) = 1
),
cov_cur_cond AS (
  SELECT * FROM condition_occurrence
  QUALIFY row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY etl_loaded_at DESC) = 1
),
cov_cur_drug AS (
  SELECT * FROM drug_exposure
  QUALIFY row_number() OVER (PARTITION BY drug_exposure_id ORDER BY etl_loaded_at DESC) = 1
),
cov_cond AS (
  SELECT DISTINCT s.subject_id, c.condition_concept_id AS concept, 102 AS suffix
  FROM subj s JOIN cov_cur_cond c ON c.person_id = s.subject_id AND c.condition_start_date BETWEEN s.index_date - 365 AND s.index_date - 1
  UNION ALL
  SELECT DISTINCT s.subject_id, c.condition_concept_id, 103
  FROM subj s JOIN cov_cur_cond c ON c.person_id = s.subject_id AND c.condition_start_date BETWEEN s.index_date - 30 AND s.index_date - 1
  UNION ALL
  SELECT DISTINCT s.subject_id, d.drug_concept_id, 402
  FROM subj s JOIN cov_cur_drug d ON d.person_id = s.subject_id AND d.drug_exposure_start_date BETWEEN s.index_date - 365 AND s.index_date - 1
  UNION ALL
  SELECT DISTINCT s.subject_id, d.drug_concept_id, 403
  FROM subj s JOIN cov_cur_drug d ON d.person_id = s.subject_id AND d.drug_exposure_start_date BETWEEN s.index_date - 30 AND s.index_date - 1
),
cov_op AS (
  SELECT s.subject_id, op.observation_period_start_date AS op_start, op.observation_period_end_date AS op_end
  FROM subj s JOIN observation_period op ON op.person_id = s.subject_id
   AND s.index_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date
  QUALIFY row_number() OVER (PARTITION BY s.subject_id ORDER BY op.observation_period_start_date, op.observation_period_end_date) = 1
),
covariates AS (
  SELECT s.subject_id, CAST((year(s.index_date) - p.year_of_birth) // 5 * 1000 + 3 AS BIGINT) AS covariate_id, 1.0 AS covariate_value
  FROM subj s JOIN person p ON p.person_id = s.subject_id WHERE p.year_of_birth IS NOT NULL
  UNION ALL SELECT subject_id, CAST(year(index_date) * 1000 + 6 AS BIGINT), 1.0 FROM subj
  UNION ALL SELECT subject_id, CAST(month(index_date) * 1000 + 7 AS BIGINT), 1.0 FROM subj
  UNION ALL SELECT subject_id, CAST(concept * 1000 + suffix AS BIGINT), 1.0 FROM cov_cond
  UNION ALL SELECT s.subject_id, 1002, CAST(year(s.index_date) - p.year_of_birth AS DOUBLE)
  FROM subj s JOIN person p ON p.person_id = s.subject_id WHERE p.year_of_birth IS NOT NULL
  UNION ALL SELECT o.subject_id, 1008, CAST(date_diff('day', o.op_start, s.index_date) AS DOUBLE) FROM cov_op o JOIN subj s USING (subject_id)
  UNION ALL SELECT o.subject_id, 1009, CAST(date_diff('day', s.index_date, o.op_end) AS DOUBLE) FROM cov_op o JOIN subj s USING (subject_id)
  UNION ALL SELECT subject_id, 1010, CAST(date_diff('day', index_date, end_date) AS DOUBLE) FROM subj
  UNION ALL SELECT s.subject_id, 1041, CAST((SELECT count(*) FROM cov_cond c WHERE c.subject_id = s.subject_id AND c.suffix = 402) AS DOUBLE) FROM subj s
),
cov_n AS (SELECT count(DISTINCT subject_id) AS n FROM covariates),
bin AS (
  SELECT covariate_id, CAST(count(*) AS BIGINT) AS sum_value, count(*) / (SELECT n FROM cov_n) AS mean_value,
         sqrt(((SELECT n FROM cov_n) * count(*) + count(*)) / ((SELECT n FROM cov_n) * (SELECT n FROM cov_n))) AS sd,
         CAST((SELECT n FROM cov_n) AS BIGINT) AS n
  FROM covariates WHERE covariate_id % 1000 IN (3, 6, 7, 102, 103, 402, 403) GROUP BY covariate_id
),
cont_vc AS (
  SELECT covariate_id, covariate_value AS v, count(*) AS n FROM covariates
  WHERE covariate_id IN (1002, 1008, 1009, 1010, 1041) GROUP BY ALL
),
cont_cum AS (
  SELECT *, sum(n) OVER (PARTITION BY covariate_id ORDER BY v) AS c, sum(n) OVER (PARTITION BY covariate_id) AS total FROM cont_vc
),
cont AS (
  SELECT covariate_id, CAST(any_value(total) AS BIGINT) AS count_value, sum(n * v) / any_value(total) AS mean,
         CASE WHEN any_value(total) = 1 THEN 0.0 ELSE sqrt((any_value(total) * sum(n * v * v) - sum(n * v) * sum(n * v)) / (any_value(total) * (any_value(total) - 1))) END AS sd,
         min(v) AS min_value,
         min(v) FILTER (WHERE c * 100 >= 10 * total) AS p10_value,
         min(v) FILTER (WHERE c * 100 >= 25 * total) AS p25_value,
         min(v) FILTER (WHERE c * 100 >= 50 * total) AS median_value,
         min(v) FILTER (WHERE c * 100 >= 75 * total) AS p75_value,
         min(v) FILTER (WHERE c * 100 >= 90 * total) AS p90_value,
         max(v) AS max_value
  FROM cont_cum GROUP BY covariate_id
),
bin_rep AS (
  SELECT b.covariate_id,
         CASE b.covariate_id % 1000
           WHEN 3 THEN 'age group: ' || CAST(b.covariate_id // 1000 * 5 AS VARCHAR) || '-' || CAST(b.covariate_id // 1000 * 5 + 4 AS VARCHAR)
           WHEN 6 THEN 'index year: ' || CAST(b.covariate_id // 1000 AS VARCHAR)
           WHEN 7 THEN 'index month: ' || CAST(b.covariate_id // 1000 AS VARCHAR)
           WHEN 102 THEN 'condition -365 through -1 days relative to index: ' || c.concept_name
           WHEN 103 THEN 'condition -30 through -1 days relative to index: ' || c.concept_name
           WHEN 402 THEN 'drug -365 through -1 days relative to index: ' || c.concept_name
           WHEN 403 THEN 'drug -30 through -1 days relative to index: ' || c.concept_name END AS covariate_name,
         b.sum_value, round(b.mean_value * 100, 2) AS proportion_pct, round(b.sd, 2) AS sd
  FROM bin b LEFT JOIN concept c ON c.concept_id = b.covariate_id // 1000 AND b.covariate_id % 1000 IN (102, 103, 402, 403)
  WHERE b.sum_value >= 5
),
cont_rep AS (
  SELECT covariate_id,
         CASE covariate_id WHEN 1002 THEN 'age in years' WHEN 1008 THEN 'observation time prior to index'
              WHEN 1009 THEN 'observation time after index' WHEN 1010 THEN 'time in cohort'
              WHEN 1041 THEN 'distinct drugs in prior year' END AS covariate_name,
         count_value, round(mean, 2) AS mean, round(sd, 2) AS sd, round(min_value, 2) AS min_value,
         round(p10_value, 2) AS p10_value, round(p25_value, 2) AS p25_value, round(median_value, 2) AS median_value,
         round(p75_value, 2) AS p75_value, round(p90_value, 2) AS p90_value, round(max_value, 2) AS max_value
  FROM cont
),
t1 AS (
  SELECT covariate_id, covariate_name, 'binary' AS kind, sum_value AS count_value, proportion_pct AS value, sd FROM bin_rep
  UNION ALL
  SELECT covariate_id, covariate_name, 'continuous', count_value, mean, sd FROM cont_rep
)
SELECT * FROM bin_rep
