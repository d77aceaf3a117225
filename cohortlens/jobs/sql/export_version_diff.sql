-- uses: unified_mart_versions unified_mart
WITH earlier AS (SELECT * EXCLUDE (version) FROM unified_mart_versions WHERE version = 'old')
SELECT
    year,
    region,
    age_group,
    gender,
    if(earlier.nb_etudiants IS NULL, 'added', 'changed') AS change_type,
    earlier.nb_etudiants AS old_nb_etudiants,
    later.nb_etudiants AS new_nb_etudiants,
    earlier.gap_femmes_pct AS old_gap_femmes_pct,
    later.gap_femmes_pct AS new_gap_femmes_pct,
    earlier.ecart_representation AS old_ecart_representation,
    later.ecart_representation AS new_ecart_representation
FROM (FROM unified_mart EXCEPT FROM earlier) AS later
LEFT JOIN earlier USING (year, region, age_group, gender)
