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
tpe_cand AS (
  SELECT e.person_id, e.occurrence_id, e.start_date,
         op.observation_period_start_date AS op_start, op.observation_period_end_date AS op_end
  FROM cond_ev e
  JOIN person p ON p.person_id = e.person_id
  JOIN observation_period op ON op.person_id = e.person_id
  WHERE e.cohort_definition_id = 1 AND e.codeset_id = 4
    AND e.start_date BETWEEN DATE '2001-01-01' AND DATE '2019-12-31'
    AND p.year_of_birth IS NOT NULL AND year(e.start_date) - p.year_of_birth >= 18
    AND op.observation_period_start_date + 365 <= e.start_date
    AND e.start_date <= op.observation_period_end_date
),
tpe AS (
  SELECT person_id, occurrence_id AS event_id, start_date AS index_date, op_start, op_end FROM tpe_cand
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY start_date, occurrence_id, op_start, op_end DESC) = 1
),
rules AS (
  SELECT t.person_id, t.event_id, 0 AS rule_sequence FROM tpe t
  WHERE EXISTS (SELECT 1 FROM drug_ev d WHERE d.cohort_definition_id = 1 AND d.codeset_id = 3
                AND d.person_id = t.person_id AND d.start_date >= DATE '2001-01-01'
                AND d.start_date BETWEEN t.op_start AND t.op_end)
  UNION ALL
  SELECT t.person_id, t.event_id, 1 FROM tpe t
  WHERE NOT EXISTS (SELECT 1 FROM cond_ev e WHERE e.cohort_definition_id = 1 AND e.codeset_id = 4
                    AND e.person_id = t.person_id AND e.start_date BETWEEN t.op_start AND t.index_date - 1)
  UNION ALL
  SELECT t.person_id, t.event_id, 2 FROM tpe t
  WHERE NOT EXISTS (SELECT 1 FROM cond_ev e WHERE e.cohort_definition_id = 1 AND e.codeset_id = 5
                    AND e.person_id = t.person_id AND e.start_date BETWEEN t.op_start AND t.index_date)
  UNION ALL
  SELECT t.person_id, t.event_id, 3 FROM tpe t
  WHERE (SELECT count(*) FROM cond_ev e WHERE e.cohort_definition_id = 1 AND e.codeset_id = 5
         AND e.person_id = t.person_id AND e.start_date BETWEEN t.index_date AND t.op_end) <= 1
  UNION ALL
  SELECT t.person_id, t.event_id, 4 FROM tpe t
  WHERE NOT EXISTS (SELECT 1 FROM drug_ev d WHERE d.cohort_definition_id = 1 AND d.codeset_id = 2
                    AND d.person_id = t.person_id AND d.start_date BETWEEN t.op_start AND least(t.op_end, t.index_date + 30))
  UNION ALL
  SELECT t.person_id, t.event_id, 5 FROM tpe t
  WHERE NOT EXISTS (SELECT 1 FROM drug_ev d WHERE d.cohort_definition_id = 1 AND d.codeset_id = 3
                    AND d.person_id = t.person_id AND d.start_date BETWEEN t.op_start AND least(t.op_end, t.index_date - 30))
),
mask AS (
  SELECT t.person_id, t.event_id, t.index_date, t.op_start, t.op_end,
         CAST(COALESCE(r.m, 0) AS BIGINT) AS inclusion_rule_mask
  FROM tpe t LEFT JOIN (
    SELECT person_id, event_id, bit_or(CAST(1 AS BIGINT) << rule_sequence) AS m FROM rules GROUP BY ALL
  ) r ON r.person_id = t.person_id AND r.event_id = t.event_id
),
best AS (
  SELECT person_id, event_id, inclusion_rule_mask FROM mask
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY bit_count(inclusion_rule_mask) DESC,
     CASE WHEN inclusion_rule_mask = 0 THEN 0 ELSE CAST(log2(inclusion_rule_mask & -inclusion_rule_mask) AS INTEGER) END,
     index_date, event_id) = 1
),
target_rows AS (
  SELECT 1 AS cohort_definition_id, person_id AS subject_id, index_date AS cohort_start_date, op_end AS cohort_end_date
  FROM mask WHERE inclusion_rule_mask = 63
),
outcome_rows AS (
  SELECT e.cohort_definition_id, e.person_id AS subject_id, min(e.start_date) AS cohort_start_date,
         min(e.start_date) AS cohort_end_date
  FROM cond_ev e
  WHERE e.cohort_definition_id IN (2, 4, 5, 6, 7, 8) AND e.codeset_id = 0
    AND e.start_date BETWEEN DATE '2001-01-01' AND DATE '2019-12-31'
    AND EXISTS (SELECT 1 FROM observation_period op WHERE op.person_id = e.person_id
                AND e.start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date)
  GROUP BY 1, 2
),
first_ever AS (
  SELECT person_id, occurrence_id AS event_id, start_date FROM cond_ev
  WHERE cohort_definition_id = 3 AND codeset_id = 0
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY start_date, occurrence_id) = 1
),
confirmed_rows AS (
  SELECT DISTINCT 3 AS cohort_definition_id, f.person_id AS subject_id, f.start_date AS cohort_start_date,
         f.start_date AS cohort_end_date
  FROM first_ever f
  JOIN observation_period op ON op.person_id = f.person_id
   AND f.start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date
  WHERE f.start_date BETWEEN DATE '2001-01-01' AND DATE '2019-12-31'
    AND EXISTS (SELECT 1 FROM cond_ev e WHERE e.cohort_definition_id = 3 AND e.codeset_id = 0
                AND e.person_id = f.person_id AND e.start_date BETWEEN f.start_date + 1 AND f.start_date + 90
                AND e.start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date)
    AND EXISTS (SELECT 1 FROM cond_ev e WHERE e.cohort_definition_id = 3 AND e.codeset_id = 0
                AND e.person_id = f.person_id AND e.start_date >= f.start_date + 91
                AND e.start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date)
),
built AS (
  SELECT * FROM target_rows UNION ALL SELECT * FROM outcome_rows UNION ALL SELECT * FROM confirmed_rows
)
SELECT * FROM best
