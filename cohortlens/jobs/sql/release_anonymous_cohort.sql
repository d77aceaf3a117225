-- uses: stage_enrolments age_bands
WITH exact AS (
    SELECT 0 AS level, user_id, year_path_started AS year, region, age_group, gender,
        count(DISTINCT user_id) OVER (PARTITION BY year_path_started, region, age_group, gender) AS people
    FROM stage_enrolments
),
banded AS (
    SELECT 1, user_id, year, region, age_group_insee, gender,
        count(DISTINCT user_id) OVER (PARTITION BY year, region, age_group_insee, gender) AS people
    FROM exact JOIN age_bands USING (age_group) WHERE exact.people < 5
),
national AS (
    SELECT 2, user_id, year, NULL, age_group_insee, gender,
        count(DISTINCT user_id) OVER (PARTITION BY year, age_group_insee, gender)
    FROM banded WHERE people < 5
)
SELECT level, year, region, age_group, gender, count(*) AS nb_records, max(people) AS nb_etudiants
FROM (FROM exact UNION ALL FROM banded UNION ALL FROM national) WHERE people >= 5 GROUP BY ALL
