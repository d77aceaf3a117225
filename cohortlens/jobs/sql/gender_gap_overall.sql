-- uses: population_by_year_gender cohort_by_gender
WITH inhabitants AS (
    SELECT gender, sum(population_insee) / nullif(sum(sum(population_insee)) OVER (), 0) AS part_insee
    FROM population_by_year_gender
    GROUP BY gender
)
SELECT *, 100 * (part_oc - part_insee) AS ecart_pts FROM cohort_by_gender FULL JOIN inhabitants USING (gender)
