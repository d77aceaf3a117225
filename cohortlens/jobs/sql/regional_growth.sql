-- uses: stage_enrolments
WITH yearly AS (
    SELECT region, year, count(DISTINCT user_id) AS nb_etudiants
    FROM (SELECT DISTINCT region, unnest([2022, 2023, 2024, 2025]) AS year FROM stage_enrolments)
    LEFT JOIN (SELECT region, year_path_started AS year, user_id FROM stage_enrolments) USING (region, year)
    GROUP BY ALL
)
SELECT
    *,
    nb_etudiants - lag(nb_etudiants) OVER history AS yearly_change,
    100 * yearly_change / nullif(lag(nb_etudiants) OVER history, 0) AS growth_pct,
    (rank() OVER (PARTITION BY year ORDER BY nb_etudiants DESC))::INTEGER AS year_rank
FROM yearly
WINDOW history AS (PARTITION BY region ORDER BY year)
