SELECT cohort_definition_id, replace(regexp_replace(replace(regexp_replace(cohort_name, 'XS_', ''), '&', '('), '%', ')'), '_', ' ') AS label FROM cohort_definition
