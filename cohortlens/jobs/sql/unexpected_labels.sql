-- uses: raw_enrolment_values age_bands
SELECT column_name, raw_value, count(*) AS nb_rows
FROM raw_enrolment_values
WHERE CASE column_name
    WHEN 'path_category_name' THEN raw_value != 'Data'
    WHEN 'age_group' THEN raw_value NOT IN (SELECT age_group FROM age_bands)
    WHEN 'gender' THEN raw_value NOT IN ('F', 'M', 'Non renseigné')
    WHEN 'year_path_started' THEN NOT regexp_full_match(raw_value, '202[2-5]')
END
GROUP BY ALL
