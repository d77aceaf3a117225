-- uses: stage_enrolments
SELECT year_path_started, region, age_group, gender, path_category_name, count(*) AS nb_etudiants
FROM stage_enrolments
GROUP BY ALL
