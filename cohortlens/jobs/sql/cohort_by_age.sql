-- uses: stage_enrolments
SELECT age_group, count(*) AS nb_etudiants FROM stage_enrolments GROUP BY ALL
