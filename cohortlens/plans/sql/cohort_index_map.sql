WITH imap AS (
  SELECT cohort_definition_id, CAST(row_number() OVER (ORDER BY list_order, cohort_definition_id) - 1 AS INTEGER) AS cohort_index,
         replace(regexp_replace(replace(regexp_replace(cohort_name, 'XS_', ''), '&', '('), '%', ')'), '_', ' ') AS label
  FROM cohort_definition WHERE source = 'given' AND cohort_type = 1
),
tpev AS (
  SELECT t.subject_id, t.cohort_start_date AS target_start, t.cohort_end_date AS target_end, m.cohort_index,
         e.cohort_start_date AS event_start, e.cohort_end_date + 1 AS event_end
  FROM cohort t
  JOIN cohort e ON e.subject_id = t.subject_id
  JOIN imap m ON m.cohort_definition_id = e.cohort_definition_id
  WHERE t.cohort_definition_id = 101 AND e.cohort_start_date BETWEEN t.cohort_start_date AND t.cohort_end_date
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
  SELECT 101 AS target_cohort_id, subject_id, ordinal, combo_id, segment_start AS cohort_start_date,
         segment_end AS cohort_end_date
  FROM numbered WHERE ordinal <= 10
),
pstats AS (
  SELECT 101 AS target_cohort_id,
         CAST((SELECT count(*) FROM cohort WHERE cohort_definition_id = 101) AS BIGINT) AS target_cohort_count,
         CAST((SELECT count(DISTINCT subject_id) FROM pev) AS BIGINT) AS pathways_count
),
per_subject AS (SELECT subject_id, max(CASE WHEN ordinal = 1 THEN combo_id END) AS step_1, max(CASE WHEN ordinal = 2 THEN combo_id END) AS step_2, max(CASE WHEN ordinal = 3 THEN combo_id END) AS step_3, max(CASE WHEN ordinal = 4 THEN combo_id END) AS step_4, max(CASE WHEN ordinal = 5 THEN combo_id END) AS step_5, max(CASE WHEN ordinal = 6 THEN combo_id END) AS step_6, max(CASE WHEN ordinal = 7 THEN combo_id END) AS step_7, max(CASE WHEN ordinal = 8 THEN combo_id END) AS step_8, max(CASE WHEN ordinal = 9 THEN combo_id END) AS step_9, max(CASE WHEN ordinal = 10 THEN combo_id END) AS step_10 FROM pev GROUP BY subject_id),
paths AS (
  SELECT 101 AS target_cohort_id, step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8, step_9, step_10,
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
  SELECT 101 AS target_cohort_id, year, age_group, step_1, step_2, step_3, step_4, step_5, step_6, step_7, step_8,
         step_9, step_10, CAST(count(*) AS BIGINT) AS count_value
  FROM per_subject_strat GROUP BY ALL
)
SELECT cohort_definition_id, cohort_index, CAST(1 AS BIGINT) << cohort_index AS powered_index, label FROM imap
