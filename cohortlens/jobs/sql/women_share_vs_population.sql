-- uses: gender_share_by_year population_by_year_gender
WITH students AS (
    SELECT
        year_path_started AS year,
        gender,
        nb_etudiants AS value_oc,
        (sum(nb_etudiants) OVER (PARTITION BY year_path_started))::BIGINT AS total_oc
    FROM gender_share_by_year
),
inhabitants AS (
    SELECT
        year,
        max(population_insee) FILTER (gender = 'F') AS value_insee,
        sum(population_insee)::BIGINT AS total_insee
    FROM population_by_year_gender
    GROUP BY year
)
SELECT *, value_oc / total_oc AS part_f_oc, if(total_insee > 0, value_insee / total_insee, NULL) AS part_f_insee
FROM students LEFT JOIN inhabitants USING (year)
WHERE gender = 'F'
