-- uses: stage_enrolments
SELECT gender, count(*) AS nb_etudiants, count(*) / sum(count(*)) OVER () AS part_oc
FROM stage_enrolments
WHERE gender IN ('F', 'M')
GROUP BY gender
