-- uses: stage_enrolments age_bands population_by_region_age
WITH students AS (
    SELECT year_path_started AS year, region, age_group_insee AS age_group, gender, count(DISTINCT user_id) AS n
    FROM stage_enrolments JOIN age_bands USING (age_group)
    GROUP BY 1, 2, 3, 4
),
inhabitants AS (SELECT year, region, age_group, gender, population_insee AS p FROM population_by_region_age)
SELECT
    year,
    region,
    age_group,
    gender,
    coalesce(n, 0) AS nb_etudiants,
    coalesce(p, 0) AS population_insee,
    sign(p) * ((20000 * nb_etudiants + abs(p)) // nullif(2 * abs(p), 0)) / 1e2 AS penetration_pct,
    if(sum(n) OVER place > 0, nb_etudiants / sum(n) OVER place, NULL) AS part_etudiants,
    if(sum(p) OVER place > 0, population_insee / sum(p) OVER place, NULL) AS part_insee,
    100 * (part_etudiants - part_insee) AS ecart_points
FROM students FULL JOIN inhabitants USING (year, region, age_group, gender)
WHERE gender IN ('F', 'M') AND age_group != '0-19 ans'
WINDOW place AS (PARTITION BY year, region)
