WITH codesets AS (
  SELECT DISTINCT cohort_definition_id, codeset_id, concept_id FROM (
    SELECT i.cohort_definition_id, i.codeset_id, i.concept_id
    FROM concept_set_item i JOIN concept c ON c.concept_id = i.concept_id
    UNION ALL
    SELECT i.cohort_definition_id, i.codeset_id, a.descendant_concept_id
    FROM concept_set_item i
    JOIN concept listed ON listed.concept_id = i.concept_id
    JOIN concept_ancestor a ON a.ancestor_concept_id = i.concept_id
    JOIN concept c ON c.concept_id = a.descendant_concept_id AND c.invalid_reason IS NULL
    WHERE i.include_descendants
  ) x
),
cond_cur AS (
  SELECT * FROM condition_occurrence
  QUALIFY row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY etl_loaded_at DESC) = 1
),
drug_cur AS (
  SELECT * FROM drug_exposure
  QUALIFY row_number() OVER (PARTITION BY drug_exposure_id ORDER BY etl_loaded_at DESC) = 1
),
cond_ev AS (
  SELECT s.cohort_definition_id, s.codeset_id, c.condition_occurrence_id AS occurrence_id, c.person_id,
         c.condition_concept_id AS concept_id, c.condition_start_date AS start_date,
         COALESCE(c.condition_end_date, c.condition_start_date + 1) AS end_date, c.visit_occurrence_id
  FROM cond_cur c JOIN codesets s ON s.concept_id = c.condition_concept_id
),
drug_ev AS (
  SELECT s.cohort_definition_id, s.codeset_id, d.drug_exposure_id AS occurrence_id, d.person_id,
         d.drug_concept_id AS concept_id, d.drug_exposure_start_date AS start_date,
         COALESCE(d.drug_exposure_end_date, d.drug_exposure_start_date + 1) AS end_date, d.visit_occurrence_id
  FROM drug_cur d JOIN codesets s ON s.concept_id = d.drug_concept_id
)
SELECT 'condition_occurrence' AS table_name, 'end_before_start' AS rule, CAST((SELECT count(*) FROM cond_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE condition_end_date IS NOT NULL AND condition_end_date < condition_start_date) AS BIGINT) AS failed FROM cond_cur r
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'unknown_person' AS rule, CAST((SELECT count(*) FROM cond_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM person)) AS BIGINT) AS failed FROM cond_cur r
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'unknown_concept' AS rule, CAST((SELECT count(*) FROM cond_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE condition_concept_id NOT IN (SELECT concept_id FROM concept)) AS BIGINT) AS failed FROM cond_cur r
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'invalid_concept' AS rule, CAST((SELECT count(*) FROM cond_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE condition_concept_id IN (SELECT concept_id FROM concept WHERE invalid_reason IS NOT NULL)) AS BIGINT) AS failed FROM cond_cur r
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'outside_observation' AS rule, CAST((SELECT count(*) FROM cond_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM observation_period op WHERE op.person_id = r.person_id AND r.condition_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date)) AS BIGINT) AS failed FROM cond_cur r
UNION ALL
SELECT 'drug_exposure' AS table_name, 'end_before_start' AS rule, CAST((SELECT count(*) FROM drug_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE drug_exposure_end_date IS NOT NULL AND drug_exposure_end_date < drug_exposure_start_date) AS BIGINT) AS failed FROM drug_cur r
UNION ALL
SELECT 'drug_exposure' AS table_name, 'unknown_person' AS rule, CAST((SELECT count(*) FROM drug_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM person)) AS BIGINT) AS failed FROM drug_cur r
UNION ALL
SELECT 'drug_exposure' AS table_name, 'unknown_concept' AS rule, CAST((SELECT count(*) FROM drug_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE drug_concept_id NOT IN (SELECT concept_id FROM concept)) AS BIGINT) AS failed FROM drug_cur r
UNION ALL
SELECT 'drug_exposure' AS table_name, 'invalid_concept' AS rule, CAST((SELECT count(*) FROM drug_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE drug_concept_id IN (SELECT concept_id FROM concept WHERE invalid_reason IS NOT NULL)) AS BIGINT) AS failed FROM drug_cur r
UNION ALL
SELECT 'drug_exposure' AS table_name, 'outside_observation' AS rule, CAST((SELECT count(*) FROM drug_cur) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM observation_period op WHERE op.person_id = r.person_id AND r.drug_exposure_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date)) AS BIGINT) AS failed FROM drug_cur r
