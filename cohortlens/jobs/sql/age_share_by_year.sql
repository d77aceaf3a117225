-- uses: stage_enrolments
SELECT
    year_path_started,
    age_group,
    count(*) AS nb_etudiants,
    count(*) / sum(count(*)) OVER (PARTITION BY year_path_started) AS part_age
FROM stage_enrolments
GROUP BY year_path_started, age_group
