-- uses: delivered_lines
SELECT
    fields[1] AS user_id,
    fields[2] AS path_category_name,
    fields[3] AS age_group,
    fields[4] AS gender,
    fields[5] AS region,
    fields[6] AS year_path_started
FROM delivered_lines
WHERE delivery = 'enrolment_csv' AND is_loaded AND NOT is_resent
