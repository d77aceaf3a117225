-- uses: stage_population
SELECT year, gender_insee AS gender, sum(population)::BIGINT AS population_insee
FROM stage_population
WHERE gender_insee != 'ALL'
GROUP BY ALL
