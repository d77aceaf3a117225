-- uses: stage_population
SELECT
    year,
    region_name_standardized AS region,
    age_group_insee AS age_group,
    gender_insee AS gender,
    replace(gender_insee, 'ALL', 'Ensemble') AS gender_label,
    sum(population)::BIGINT AS population_insee,
    count(DISTINCT region_code) AS nb_departments
FROM stage_population
GROUP BY ALL
