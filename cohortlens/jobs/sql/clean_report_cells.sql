-- uses: cohort_profile population_by_region_age
SELECT * REPLACE (
    replace(
        regexp_replace(region, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        'Centre-Val de Loire',
        'Centre-Val-de-Loire'
    ) AS region
)
FROM (
    SELECT 'cohort' AS side, year_path_started AS year, region, age_group, gender, nb_etudiants AS headcount
    FROM cohort_profile
    UNION ALL
    SELECT 'population', year, region, age_group, gender, population_insee FROM population_by_region_age
)
