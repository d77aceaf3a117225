-- uses: cohort_by_region region_representation gap_by_region_gender
SELECT
    'Territoires' AS page, visual, metric, series, source, unit, 'Region' AS x_field, region AS x_value,
    NULL::INTEGER AS year, region, gender, NULL::VARCHAR AS age_group, value::DOUBLE AS value
FROM (
    SELECT 'Repartition region OC', 'Nombre etudiants', 'Nombre etudiants', 'OC', 'effectif',
        region, NULL, nb_etudiants FROM cohort_by_region
    UNION ALL SELECT 'Part OC vs INSEE par region', 'Part regionale', 'Part OC', 'OC', 'ratio',
        region, NULL, part_oc FROM region_representation
    UNION ALL SELECT 'Part OC vs INSEE par region', 'Part regionale', 'Part INSEE', 'INSEE', 'ratio',
        region, NULL, part_insee FROM region_representation
    UNION ALL SELECT 'Ecart OC vs INSEE par region', 'Ecart regional', 'Ecart OC vs INSEE', 'OC_vs_INSEE', 'points',
        region, NULL, ecart_points FROM region_representation
    UNION ALL SELECT 'Heatmap ecart region genre', 'Ecart regional genre', gender, 'OC_vs_INSEE', 'points',
        region, gender, ecart_points FROM gap_by_region_gender
) AS points (visual, metric, series, source, unit, region, gender, value)
