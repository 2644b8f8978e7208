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
),
flagged AS (
  SELECT codeset_id, person_id, start_date AS s, end_date AS e,
         CASE WHEN start_date <= max(end_date) OVER (
                PARTITION BY codeset_id, person_id ORDER BY start_date, end_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_era
  FROM drug_ev WHERE cohort_definition_id = 1 AND codeset_id IN (2, 3) AND end_date >= start_date
),
grouped AS (
  SELECT *, sum(new_era) OVER (PARTITION BY codeset_id, person_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM flagged
)
SELECT codeset_id, person_id, min(s) AS era_start_date, max(e) AS era_end_date, CAST(count(*) AS BIGINT) AS exposure_count
FROM grouped GROUP BY codeset_id, person_id, g
