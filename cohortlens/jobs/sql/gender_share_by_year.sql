-- uses: cohort_by_year_gender
SELECT *, nb_etudiants / sum(nb_etudiants) OVER (PARTITION BY year_path_started) AS part_genre
FROM cohort_by_year_gender
WHERE gender IN ('F', 'M')
