WITH counted AS (
    SELECT year, department_code, count(*) AS n, sum(ensemble_total)::BIGINT AS inhabitants, min(region_code) AS placed
    FROM population_wide WHERE year BETWEEN 2022 AND 2025 GROUP BY ALL
),
listed AS (
    SELECT department_code, count(*) AS regions, min(region_code) AS expected
    FROM (SELECT DISTINCT department_code, region_code FROM geography) GROUP BY ALL
),
examined AS (
    SELECT unnest([2022, 2023, 2024, 2025]) AS year, department_code
    FROM (SELECT department_code FROM counted UNION SELECT department_code FROM listed)
    WHERE department_code IS NOT NULL
)
SELECT
    year,
    department_code,
    CASE
        WHEN n IS NULL THEN 'missing'
        WHEN n > 1 THEN 'repeated'
        WHEN regions IS NULL THEN 'unknown'
        WHEN regions > 1 THEN 'ambiguous'
        WHEN placed IS DISTINCT FROM expected THEN 'other_region'
    END AS finding,
    coalesce(n, 0) AS nb_rows,
    inhabitants
FROM examined LEFT JOIN counted USING (year, department_code) LEFT JOIN listed USING (department_code)
WHERE finding IS NOT NULL
