-- uses: reconcile_cohort
SELECT
    coalesce(year_path_started, year) AS year,
    coalesce(region, insee_region) AS region,
    count(*) FILTER (match_status = 'matched') AS nb_matched,
    count(*) FILTER (match_status = 'etudiants_only' AND gender = 'Non renseigné') AS nb_unknown_gender,
    count(*) FILTER (match_status = 'etudiants_only' AND gender != 'Non renseigné') AS nb_no_population,
    count(*) FILTER (match_status = 'insee_only') AS nb_unused_cells
FROM reconcile_cohort
GROUP BY 1, 2
