-- uses: stage_enrolments
SELECT strip_accents(gender) AS gender, count(*) AS nb_etudiants, count(*) / sum(count(*)) OVER () AS share
FROM stage_enrolments
GROUP BY gender
