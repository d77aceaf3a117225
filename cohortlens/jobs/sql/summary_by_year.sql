-- uses: gender_summary
SELECT
    year,
    sum(nb_etudiants)::BIGINT AS nb_etudiants,
    sum(population_insee)::BIGINT AS population_insee,
    round(avg(ecart_points), 6) + 0.0 AS ecart_points_moyen
FROM gender_summary
GROUP BY year
