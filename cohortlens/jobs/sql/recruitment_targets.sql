-- uses: adult_representation
WITH cells AS (
    SELECT *, sum(nb_etudiants) OVER (PARTITION BY year) AS n, sum(population_insee) OVER (PARTITION BY year) AS p
    FROM adult_representation
    WHERE population_insee > 0
)
SELECT
    year,
    (row_number() OVER (
        PARTITION BY year ORDER BY n * population_insee - nb_etudiants * p DESC, region, age_group, gender
    ))::INTEGER AS priority,
    region,
    age_group,
    gender,
    nb_etudiants,
    population_insee,
    n * population_insee / p AS expected_students,
    expected_students - nb_etudiants AS shortfall
FROM cells
WHERE n * population_insee > nb_etudiants * p
QUALIFY priority <= 10
