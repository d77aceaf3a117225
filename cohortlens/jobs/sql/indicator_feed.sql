-- uses: cohort_by_year cohort_by_gender cohort_by_age cohort_by_region women_share_vs_population
-- uses: gap_by_region_gender women_gap_by_year absolute_gap_by_year
SELECT metric_id, metric_label, year, region, gender, age_group, source, value::DOUBLE AS value
FROM (
    SELECT 'oc_students_total_year', 'Evolution du nombre etudiants OC', year_path_started, NULL, NULL, NULL,
        'OC', nb_etudiants FROM cohort_by_year
    UNION ALL SELECT 'oc_gender_distribution', 'Repartition OC par genre', NULL, NULL, gender, NULL,
        'OC', nb_etudiants FROM cohort_by_gender
    UNION ALL SELECT 'oc_age_distribution', 'Repartition OC par tranche age', NULL, NULL, NULL, age_group,
        'OC', nb_etudiants FROM cohort_by_age
    UNION ALL SELECT 'oc_region_distribution', 'Repartition OC par region', NULL, region, NULL, NULL,
        'OC', nb_etudiants FROM cohort_by_region
    UNION ALL SELECT 'women_share_year', 'Part des femmes OC', year, NULL, gender, NULL,
        'OC', part_f_oc FROM women_share_vs_population
    UNION ALL SELECT 'women_share_year', 'Part des femmes INSEE', year, NULL, gender, NULL,
        'INSEE', part_f_insee FROM women_share_vs_population
    UNION ALL SELECT 'gap_region_gender_mean_points', 'Ecart moyen OC vs INSEE (points) par region et genre',
        NULL, region, gender, NULL, 'OC_vs_INSEE', ecart_points FROM gap_by_region_gender
    UNION ALL SELECT 'gap_women_year_points', 'Ecart OC vs INSEE femmes (points) par annee',
        year, NULL, 'F', NULL, 'OC_vs_INSEE', ecart_points FROM women_gap_by_year
    UNION ALL SELECT 'gap_abs_year_points', 'Ecart absolu moyen OC vs INSEE (points) par annee',
        year, NULL, NULL, NULL, 'OC_vs_INSEE', ecart_abs FROM absolute_gap_by_year
) AS figures (metric_id, metric_label, year, region, gender, age_group, source, value)
