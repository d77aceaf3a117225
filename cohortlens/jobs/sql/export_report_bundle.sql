-- uses: cohort_profile population_by_region_age gender_summary gender_comparison indicator_feed dashboard_feed
-- uses: cohort_by_year gender_share_by_year women_share_vs_population cohort_by_gender cohort_by_age
-- uses: age_share_by_year cohort_by_region region_representation gender_gap_overall population_by_year_gender
-- uses: cohort_by_gender_with_unknown women_gap_by_year absolute_gap_by_year gap_by_region_gender
WITH reports (name, formats, row_count) AS (
    VALUES
        ('etudiants_clean', ['csv'], (SELECT count(*) FROM cohort_profile)),
        ('insee_clean', ['csv'], (SELECT count(*) FROM population_by_region_age)),
        ('summary_clean', ['csv'], (SELECT count(*) FROM gender_summary)),
        ('comparaison_genre_etudiants_insee', ['csv', 'parquet'], (SELECT count(*) FROM gender_comparison)),
        ('indicateurs_reproductibles_final', ['csv', 'csv_fr'], (SELECT count(*) FROM indicator_feed)),
        ('pbi_dashboard_unifie', ['csv', 'csv_fr'], (SELECT count(*) FROM dashboard_feed)),
        ('trend_etu_year_total', ['csv_bom'], (SELECT count(*) FROM cohort_by_year)),
        ('trend_gender_year_pct', ['csv_bom'], (SELECT count(*) FROM gender_share_by_year)),
        ('women_oc_vs_insee', ['csv_bom'], (SELECT count(*) FROM women_share_vs_population)),
        ('repartition_genre_oc', ['csv_bom'], (SELECT count(*) FROM cohort_by_gender)),
        ('repartition_age_oc', ['csv_bom'], (SELECT count(*) FROM cohort_by_age)),
        ('trend_etu_age_year', ['csv_bom'], (SELECT count(*) FROM age_share_by_year)),
        ('repartition_region_oc', ['csv_bom'], (SELECT count(*) FROM cohort_by_region)),
        ('region_repr', ['csv_bom'], (SELECT count(*) FROM region_representation)),
        ('gender_pop_active_cmp', ['csv_bom'], (SELECT count(*) FROM gender_gap_overall)),
        ('trend_insee_year_gender', ['csv_bom'], (SELECT count(*) FROM population_by_year_gender)),
        ('repartition_genre_oc_all', ['csv_bom'], (SELECT count(*) FROM cohort_by_gender_with_unknown)),
        ('gap_f_year', ['csv_bom'], (SELECT count(*) FROM women_gap_by_year)),
        ('gap_abs_year', ['csv_bom'], (SELECT count(*) FROM absolute_gap_by_year)),
        ('heat_region_gender', ['csv_bom'], (SELECT count(*) FROM gap_by_region_gender))
)
SELECT
    format(
        MAP {'csv': '{}.csv', 'csv_fr': '{}_pbi.csv', 'csv_bom': 'pbi_{}.csv', 'parquet': '{}.parquet'}[format], name
    ) AS file_name,
    format,
    row_count
FROM (SELECT name, unnest(formats) AS format, row_count FROM reports WHERE row_count > 0)
