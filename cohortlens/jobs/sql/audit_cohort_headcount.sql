-- uses: cohort_profile stage_enrolments
SELECT
    (SELECT count(*) FROM cohort_profile) AS mart_rows,
    count(*) AS summed_students,
    count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT region) AS region_count,
    coalesce(list_sort(list(DISTINCT year_path_started)), []) AS years
FROM stage_enrolments
