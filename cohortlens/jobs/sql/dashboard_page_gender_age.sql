-- uses: cohort_by_gender_with_unknown cohort_by_age age_share_by_year
SELECT
    'Genre et age' AS page, visual, 'Nombre etudiants' AS metric, series, 'OC' AS source, 'effectif' AS unit, x_field,
    coalesce(year::VARCHAR, gender, age_group) AS x_value,
    year, NULL::VARCHAR AS region, gender, age_group, value::DOUBLE AS value
FROM (
    SELECT 'Repartition genre OC', 'Nombre etudiants', 'Genre', NULL, gender, NULL, nb_etudiants
    FROM cohort_by_gender_with_unknown
    UNION ALL
    SELECT 'Repartition age OC', 'Nombre etudiants', 'Tranche age', NULL, NULL, age_group, nb_etudiants
    FROM cohort_by_age
    UNION ALL
    SELECT 'Evolution etudiants par age et annee', age_group, 'Annee', year_path_started, NULL, age_group, nb_etudiants
    FROM age_share_by_year
) AS points (visual, series, x_field, year, gender, age_group, value)
