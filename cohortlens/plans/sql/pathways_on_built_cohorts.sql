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
),
imap AS (
  SELECT cohort_definition_id, CAST(row_number() OVER (ORDER BY list_order, cohort_definition_id) - 1 AS INTEGER) AS cohort_index,
         replace(regexp_replace(replace(regexp_replace(cohort_name, 'XS_', ''), '&', '('), '%', ')'), '_', ' ') AS label
  FROM cohort_definition WHERE source = 'built' AND cohort_type = 1
),
tpev AS (
  SELECT t.subject_id, t.cohort_start_date AS target_start, t.cohort_end_date AS target_end, m.cohort_index,
         e.cohort_start_date AS event_start, e.cohort_end_date + 1 AS event_end
  FROM built t
  JOIN built e ON e.subject_id = t.subject_id
  JOIN imap m ON m.cohort_definition_id = e.cohort_definition_id
  WHERE t.cohort_definition_id = 1 AND e.cohort_start_date BETWEEN t.cohort_start_date AND t.cohort_end_date
),
dates AS (SELECT DISTINCT subject_id, d FROM (SELECT subject_id, event_start AS d FROM tpev UNION ALL SELECT subject_id, event_end FROM tpev) x),
dates_flag AS (
  SELECT subject_id, d,
         CASE WHEN lag(d) OVER (PARTITION BY subject_id ORDER BY d) IS NULL
                OR date_diff('day', lag(d) OVER (PARTITION BY subject_id ORDER BY d), d) >= 30 THEN 1 ELSE 0 END AS new_group
  FROM dates
),
dates_grp AS (SELECT subject_id, d, sum(new_group) OVER (PARTITION BY subject_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS g FROM dates_flag),
dates_map AS (SELECT subject_id, d, min(d) OVER (PARTITION BY subject_id, g) AS mapped FROM dates_grp),
collapsed AS (
  SELECT t.subject_id, t.target_start, t.target_end, t.cohort_index, s.mapped AS event_start,
         CASE WHEN s.mapped = e.mapped THEN s.mapped + 1 ELSE e.mapped END AS event_end
  FROM tpev t
  JOIN dates_map s ON s.subject_id = t.subject_id AND s.d = t.event_start
  JOIN dates_map e ON e.subject_id = t.subject_id AND e.d = t.event_end
),
bounds AS (
  SELECT subject_id, cohort_index, event_start AS d, 1 AS t FROM collapsed
  UNION ALL SELECT subject_id, cohort_index, event_end, -1 FROM collapsed
),
open_count AS (
  SELECT *, sum(t) OVER (PARTITION BY subject_id, cohort_index ORDER BY d, t ROWS UNBOUNDED PRECEDING) AS open_n FROM bounds
),
closes AS (SELECT DISTINCT subject_id, cohort_index, d FROM open_count WHERE t = -1 AND open_n = 0),
assigned AS (
  SELECT s.subject_id, s.cohort_index, s.event_start, min(c.d) AS close_d
  FROM collapsed s JOIN closes c ON c.subject_id = s.subject_id AND c.cohort_index = s.cohort_index AND c.d >= s.event_start
  GROUP BY ALL
),
eras AS (SELECT subject_id, cohort_index, min(event_start) AS era_start, close_d AS era_end FROM assigned GROUP BY subject_id, cohort_index, close_d),
era_bounds AS (SELECT DISTINCT subject_id, d FROM (SELECT subject_id, era_start AS d FROM eras UNION ALL SELECT subject_id, era_end FROM eras) x),
segs AS (SELECT subject_id, d AS segment_start, lead(d) OVER (PARTITION BY subject_id ORDER BY d) AS segment_end FROM era_bounds),
split AS (
  SELECT s.subject_id, s.segment_start, s.segment_end, e.cohort_index
  FROM segs s JOIN eras e ON e.subject_id = s.subject_id AND e.era_start <= s.segment_start AND e.era_end >= s.segment_end
  WHERE s.segment_end IS NOT NULL
),
combos AS (
  SELECT subject_id, segment_start, segment_end, CAST(sum(CAST(1 AS BIGINT) << cohort_index) AS BIGINT) AS combo_id
  FROM split GROUP BY ALL
),
combo_flags AS (
  SELECT *, lag(combo_id) OVER (PARTITION BY subject_id ORDER BY segment_start) AS prev_combo,
         min(segment_start) OVER (PARTITION BY subject_id, combo_id) AS first_seen
  FROM combos
),
numbered AS (
  SELECT subject_id, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY segment_start) AS INTEGER) AS ordinal,
         combo_id, segment_start, segment_end
  FROM combo_flags WHERE (prev_combo IS NULL OR prev_combo <> combo_id) AND segment_start = first_seen
),
pev AS (
  SELECT 1 AS target_cohort_id, subject_id, ordinal, combo_id, segment_start AS cohort_start_date,
         segment_end AS cohort_end_date
  FROM numbered WHERE ordinal <= 10
),
pstats AS (
  SELECT 1 AS target_cohort_id,
         CAST((SELECT count(*) FROM built WHERE cohort_definition_id = 1) AS BIGINT) AS target_cohort_count,
         CAST((SELECT count(DISTINCT subject_id) FROM pev) AS BIGINT) AS pathways_count
),
per_subject AS (SELECT subject_id, max(CASE WHEN ordinal = 1 THEN combo_id END) AS step_1, max(CASE WHEN ordinal = 2 THEN combo_id END) AS step_2, max(CASE WHEN ordinal = 3 THEN combo_id END) AS step_3, max(CASE WHEN ordinal = 4 THEN combo_id END) AS step_4, max(CASE WHEN ordinal = 5 THEN combo_id END) AS step_5, max(CASE WHEN ordinal = 6 THEN combo_id END) AS step_6, max(CASE WHEN ordinal = 7 THEN combo_id END) AS step_7, max(CASE WHEN ordinal = 8 THEN combo_id END) AS step_8, max(CASE WHEN ordinal = 9 THEN combo_id END) AS step_9, max(CASE WHEN ordinal = 10 THEN combo_id END) AS step_10 FROM pev GROUP BY subject_id),
paths AS (
  SELECT 1 AS target_cohort_id, step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8, step_9, step_10,
         CAST(count(*) AS BIGINT) AS count_value
  FROM per_subject GROUP BY ALL
),
per_subject_strat AS (
  SELECT v.subject_id, max(CASE WHEN v.ordinal = 1 THEN v.combo_id END) AS step_1, max(CASE WHEN v.ordinal = 2 THEN v.combo_id END) AS step_2, max(CASE WHEN v.ordinal = 3 THEN v.combo_id END) AS step_3, max(CASE WHEN v.ordinal = 4 THEN v.combo_id END) AS step_4, max(CASE WHEN v.ordinal = 5 THEN v.combo_id END) AS step_5, max(CASE WHEN v.ordinal = 6 THEN v.combo_id END) AS step_6, max(CASE WHEN v.ordinal = 7 THEN v.combo_id END) AS step_7, max(CASE WHEN v.ordinal = 8 THEN v.combo_id END) AS step_8, max(CASE WHEN v.ordinal = 9 THEN v.combo_id END) AS step_9, max(CASE WHEN v.ordinal = 10 THEN v.combo_id END) AS step_10,
         max(year(v.cohort_start_date)) AS year,
         max(CASE WHEN year(v.cohort_start_date) - p.year_of_birth < 50 THEN 'Age group: 50 or younger'
                  WHEN year(v.cohort_start_date) - p.year_of_birth <= 75 THEN 'Age group: 50-75'
                  ELSE 'Age group: 75 or older' END) AS age_group
  FROM pev v JOIN person p ON p.person_id = v.subject_id WHERE p.year_of_birth IS NOT NULL
  GROUP BY v.subject_id
),
paths_strat AS (
  SELECT 1 AS target_cohort_id, year, age_group, step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8,
         step_9, step_10, CAST(count(*) AS BIGINT) AS count_value
  FROM per_subject_strat GROUP BY ALL
),
pp_arr AS (
  SELECT row_number() OVER () AS pid, count_value, [step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8, step_9, step_10] AS s FROM paths
),
pp_pk AS (
  SELECT a.*, k.k FROM pp_arr a, range(1, 11) k(k) WHERE list_count(a.s[1:k.k]) = k.k
),
pp_sup AS (SELECT s[1:k] AS pre, sum(count_value) AS support FROM pp_pk GROUP BY 1),
pp_depth AS (
  SELECT pk.pid, max(CASE WHEN sup.support >= 5 THEN pk.k END) AS depth
  FROM pp_pk pk JOIN pp_sup sup ON sup.pre = pk.s[1:pk.k] GROUP BY pk.pid
),
pp_blank AS (
  SELECT count_value, CASE WHEN depth >= 1 THEN s[1] END AS step_1, CASE WHEN depth >= 2 THEN s[2] END AS step_2, CASE WHEN depth >= 3 THEN s[3] END AS step_3, CASE WHEN depth >= 4 THEN s[4] END AS step_4, CASE WHEN depth >= 5 THEN s[5] END AS step_5, CASE WHEN depth >= 6 THEN s[6] END AS step_6, CASE WHEN depth >= 7 THEN s[7] END AS step_7, CASE WHEN depth >= 8 THEN s[8] END AS step_8, CASE WHEN depth >= 9 THEN s[9] END AS step_9, CASE WHEN depth >= 10 THEN s[10] END AS step_10
  FROM pp_arr JOIN pp_depth USING (pid) WHERE depth IS NOT NULL
),
pruned AS (
  SELECT 1 AS target_cohort_id, step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8, step_9, step_10, CAST(sum(count_value) AS BIGINT) AS count_value FROM pp_blank GROUP BY ALL
),
rep0 AS (SELECT pp.target_cohort_id, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_1 >> cohort_index) & 1 = 1), '') AS step_1, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_2 >> cohort_index) & 1 = 1), '') AS step_2, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_3 >> cohort_index) & 1 = 1), '') AS step_3, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_4 >> cohort_index) & 1 = 1), '') AS step_4, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_5 >> cohort_index) & 1 = 1), '') AS step_5, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_6 >> cohort_index) & 1 = 1), '') AS step_6, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_7 >> cohort_index) & 1 = 1), '') AS step_7, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_8 >> cohort_index) & 1 = 1), '') AS step_8, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_9 >> cohort_index) & 1 = 1), '') AS step_9, COALESCE((SELECT string_agg(label, '+' ORDER BY cohort_index) FROM imap WHERE (step_10 >> cohort_index) & 1 = 1), '') AS step_10, pp.count_value FROM pruned pp),
rep AS (
  SELECT target_cohort_id, step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8, step_9, step_10,
         array_to_string(list_filter([step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8, step_9, step_10], lambda x: x <> ''), ' -> ') AS final_combo, count_value,
         CASE WHEN (round(100.0 * count_value / (SELECT target_cohort_count FROM pstats), 3)) IS NULL THEN 'NA' ELSE rtrim(rtrim(printf('%.10f', round(100.0 * count_value / (SELECT target_cohort_count FROM pstats), 3)), '0'), '.') END || ' %' AS cohort_rate
  FROM rep0
)
SELECT * FROM rep
