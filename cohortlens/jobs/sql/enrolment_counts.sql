-- uses: cleaned_enrolments
SELECT year_path_started AS year, region, age_group, gender, count(*) AS nb_enrolments
FROM cleaned_enrolments
WHERE year_path_started BETWEEN 2022 AND 2025
GROUP BY ALL
