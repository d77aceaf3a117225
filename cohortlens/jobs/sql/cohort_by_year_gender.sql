-- uses: stage_enrolments
SELECT year_path_started, gender, count(*) AS nb_etudiants FROM stage_enrolments GROUP BY ALL
