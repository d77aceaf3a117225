-- uses: stage_enrolments population_by_region_age
WITH students AS (
    SELECT year_path_started AS year, region, gender, count(DISTINCT user_id) AS n FROM stage_enrolments GROUP BY ALL
),
inhabitants AS (
    SELECT year, region, gender, sum(population_insee)::BIGINT AS p FROM population_by_region_age GROUP BY ALL
)
SELECT
    year,
    region,
    gender,
    if(n IS NULL, 'insee_only', if(p IS NULL, 'etudiants_only', 'matched')) AS join_scope,
    coalesce(n, 0) AS nb_etudiants,
    coalesce(p, 0) AS population_insee,
    if(sum(n) OVER place > 0, nb_etudiants / sum(n) OVER place, NULL) AS part_etudiants,
    if(sum(p) OVER place > 0, population_insee / sum(p) OVER place, NULL) AS part_insee,
    100 * (part_etudiants - part_insee) AS ecart_points
FROM students FULL JOIN inhabitants USING (year, region, gender)
WHERE gender IN ('F', 'M')
WINDOW place AS (PARTITION BY year, region)
