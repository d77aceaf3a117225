-- uses: stage_enrolments age_bands stage_population
WITH students AS (
    SELECT age_group_insee, count(*) AS nb_etudiants FROM stage_enrolments JOIN age_bands USING (age_group) GROUP BY ALL
),
adults AS (
    SELECT age_group_insee, sum(population)::BIGINT AS population_insee
    FROM stage_population
    WHERE gender_insee = 'ALL' AND age_group_insee != '0-19 ans'
    GROUP BY ALL
)
SELECT
    age_group_insee AS age_group,
    nb_etudiants,
    population_insee,
    nb_etudiants / sum(nb_etudiants) OVER () AS part_oc,
    population_insee / nullif(sum(population_insee) OVER (), 0) AS part_insee,
    100 * (part_oc - part_insee) AS ecart_points,
    if(ecart_points > 0, 'Sur-representee', if(ecart_points < 0, 'Sous-representee', 'Neutre')) AS surrepresentation
FROM students FULL JOIN adults USING (age_group_insee)
