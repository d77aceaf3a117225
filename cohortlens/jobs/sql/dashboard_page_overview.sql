-- uses: cohort_by_year women_share_vs_population
SELECT
    'Synthese' AS page, visual, metric, series, source, unit, 'Annee' AS x_field, year::VARCHAR AS x_value,
    year, NULL::VARCHAR AS region, gender, NULL::VARCHAR AS age_group, value::DOUBLE AS value
FROM (
    SELECT 'Evolution nombre etudiants OC', 'Nombre etudiants', 'Nombre etudiants', 'OC', 'effectif',
        year_path_started, NULL, nb_etudiants FROM cohort_by_year
    UNION ALL SELECT 'Evolution repartition femmes OC vs INSEE', 'Part femmes', 'Part femmes OC', 'OC', 'ratio',
        year, gender, part_f_oc FROM women_share_vs_population
    UNION ALL SELECT 'Evolution repartition femmes OC vs INSEE', 'Part femmes', 'Part femmes INSEE', 'INSEE', 'ratio',
        year, gender, part_f_insee FROM women_share_vs_population
    UNION ALL SELECT 'Ecart femmes OC vs INSEE par annee', 'Ecart femmes', 'Ecart femmes OC vs INSEE', 'OC_vs_INSEE',
        'points', year, gender, 100 * (part_f_oc - part_f_insee) FROM women_share_vs_population
) AS points (visual, metric, series, source, unit, year, gender, value)
