-- uses: stage_enrolments
SELECT year_path_started AS year, region, age_group, gender, count(DISTINCT user_id) AS nb_etudiants
FROM stage_enrolments
GROUP BY CUBE (year_path_started, region, age_group, gender)
