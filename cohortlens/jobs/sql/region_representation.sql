-- uses: clean_report_cells cohort_by_region
WITH inhabitants AS (
    SELECT region, sum(headcount)::BIGINT AS population_insee
    FROM clean_report_cells
    WHERE side = 'population'
    GROUP BY ALL
)
SELECT
    region,
    nb_etudiants,
    nb_etudiants / sum(nb_etudiants) OVER () AS part_oc,
    population_insee / nullif(sum(population_insee) OVER (), 0) AS part_insee,
    population_insee,
    100 * (part_oc - part_insee) AS ecart_points,
    if(ecart_points > 0, 'Sur-representee', if(ecart_points < 0, 'Sous-representee', 'Neutre')) AS surrepresentation
FROM cohort_by_region FULL JOIN inhabitants USING (region)
