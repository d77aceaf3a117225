-- uses: cleaned_enrolments
SELECT
    recorded_utc::DATE AS recorded_day,
    count(*) AS nb_rows,
    count(rejection) AS nb_rejected,
    count(*) FILTER (rejection IS NULL AND gender = 'Non renseigné') AS nb_unknown_gender,
    count(*) FILTER (rejection IS NULL AND year_path_started < year(recorded_utc)) AS nb_late
FROM cleaned_enrolments
GROUP BY ALL
