-- uses: adult_representation
WITH margins AS (
    SELECT
        year,
        dimension,
        sum(nb_etudiants) AS n,
        sum(sum(nb_etudiants)) OVER whole AS all_n,
        sum(population_insee) / sum(sum(population_insee)) OVER whole AS adult_share
    FROM adult_representation UNPIVOT (label FOR dimension IN (region, age_group, gender))
    WHERE population_insee > 0
    GROUP BY year, dimension, label
    WINDOW whole AS (PARTITION BY year, dimension)
)
SELECT
    year,
    dimension,
    count(*) AS nb_groups,
    sum(abs(n / all_n - adult_share)) / 2 AS dissimilarity,
    sum((n - all_n * adult_share) ** 2 / (all_n * adult_share)) AS chi_square
FROM margins
WHERE all_n > 0
GROUP BY ALL
