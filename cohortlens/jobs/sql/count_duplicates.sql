-- uses: duplicate_enrolments
SELECT
    'enrolments' AS table_name,
    count(*) AS row_count,
    count(*) - count(DISTINCT enrolments) AS surplus_rows,
    (SELECT coalesce(sum(row_count - 1), 0)::BIGINT FROM duplicate_enrolments) AS surplus_at_grain
FROM enrolments
UNION ALL
SELECT
    'population_wide',
    count(*),
    count(*) - count(DISTINCT population_wide),
    count(*) - count(DISTINCT (year, department_code))
FROM population_wide
UNION ALL
SELECT 'geography', count(*), count(*) - count(DISTINCT geography), count(*) - count(DISTINCT [department_code])
FROM geography
