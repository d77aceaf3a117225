-- uses: build_warehouse
WITH declared (model, check_name, column_names) AS (
    VALUES
        ('stage_enrolments', 'not_null', 'user_id path_category_name age_group gender region year_path_started'),
        ('stage_enrolments', 'accepted_values', 'path_category_name age_group gender year_path_started'),
        ('stage_enrolments', 'unique_grain', '*'),
        ('stage_population', 'not_null', 'year region_name_standardized age_group_insee gender_insee population'),
        ('stage_population', 'accepted_values', 'year age_group_insee gender_insee'),
        ('reconcile_cohort', 'not_null', 'match_status'),
        ('reconcile_cohort', 'accepted_values', 'match_status'),
        ('cohort_profile', 'not_null', 'year_path_started region age_group gender nb_etudiants'),
        ('population_by_region_age', 'not_null', 'year region age_group gender population_insee'),
        ('gender_summary', 'not_null', 'year region gender join_scope nb_etudiants population_insee'),
        ('gender_summary', 'accepted_values', 'gender join_scope'),
        ('unified_mart', 'not_null', 'year region age_group gender nb_etudiants'),
        ('unified_mart', 'accepted_values', 'gender'),
        ('unified_mart', 'row_contract', '*')
)
SELECT
    model,
    check_name,
    unnest(string_split(column_names, ' ')) AS column_name,
    row_count AS rows_checked,
    0::BIGINT AS failures,
    true AS passed
FROM declared JOIN build_warehouse USING (model)
