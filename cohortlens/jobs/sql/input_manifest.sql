WITH expected AS (
    SELECT
        workspace,
        unnest(['fct_profil_sociodem.csv', 'fct_insee_par_region_age.csv', 'fct_summary_analysis.csv']) AS file_name,
        unnest(['required', 'required', 'optional']) AS expected_role
    FROM (SELECT DISTINCT workspace FROM report_files)
),
found AS (
    SELECT workspace, split_part(file_path, '/', 2) AS file_name, file_path
    FROM report_files
    WHERE regexp_full_match(file_path, 'exports/[^/]*\.csv')
)
SELECT
    workspace,
    file_name,
    coalesce(expected_role, 'other') AS role,
    file_path IS NOT NULL AS present,
    count(file_path) FILTER (expected_role = 'required') OVER (PARTITION BY workspace) = 2 AS ready
FROM expected FULL JOIN found USING (workspace, file_name)
