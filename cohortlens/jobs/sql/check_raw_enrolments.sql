-- uses: profile_raw_tables unexpected_labels duplicate_enrolments
SELECT check_name, column_name, (SELECT count(*) FROM enrolments) AS rows_checked, failures, failures = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, column_name, null_count AS failures
    FROM profile_raw_tables
    WHERE table_name = 'enrolments' AND data_type = 'string'
    UNION ALL
    SELECT 'accepted_values', column_name, coalesce(sum(nb_rows), 0)::BIGINT
    FROM (SELECT unnest(['path_category_name', 'age_group', 'gender', 'year_path_started']) AS column_name)
    LEFT JOIN unexpected_labels USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'unique_grain', '*', count(*) FROM duplicate_enrolments
)
