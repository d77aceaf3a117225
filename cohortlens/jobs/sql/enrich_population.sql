WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY department_code) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (department_name) FROM geography WHERE department_code IS NOT NULL)
)
SELECT
    * EXCLUDE (published_at, variants),
    CASE
        WHEN variants = 1 THEN 'matched'
        WHEN department_code IN (SELECT department_code FROM entries) THEN 'ambiguous'
        ELSE 'unknown'
    END AS lookup_status
FROM population_revisions LEFT JOIN (FROM entries WHERE variants = 1) USING (department_code)
