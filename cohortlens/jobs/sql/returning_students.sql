-- uses: stage_enrolments
WITH students AS (
    SELECT min(year_path_started) AS first_year, list(DISTINCT year_path_started) AS active_years
    FROM stage_enrolments
    GROUP BY user_id
)
SELECT
    first_year,
    year,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(active_years, year)) AS nb_active,
    nb_active / cohort_size AS active_share
FROM (SELECT *, unnest(range(first_year, 2026))::INTEGER AS year FROM students)
GROUP BY first_year, year
