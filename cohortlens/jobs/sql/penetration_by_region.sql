-- uses: stage_enrolments population_by_region_age
WITH students AS (
    SELECT year_path_started AS year, region, count(DISTINCT user_id) AS n FROM stage_enrolments GROUP BY ALL
),
inhabitants AS (
    SELECT year, region, sum(population_insee) AS p FROM population_by_region_age WHERE gender = 'ALL' GROUP BY ALL
)
SELECT
    year,
    region,
    n AS nb_etudiants,
    p::BIGINT AS population_insee,
    sign(p) * ((20000 * n + abs(p)) // nullif(2 * abs(p), 0)) / 1e2 AS penetration_pct
FROM students LEFT JOIN inhabitants USING (year, region)
