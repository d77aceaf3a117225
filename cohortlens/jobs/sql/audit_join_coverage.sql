-- uses: gender_summary gender_comparison
SELECT 'gender_summary' AS model, NULL AS region, join_scope AS status, count(*) AS nb_rows
FROM gender_summary
GROUP BY join_scope
UNION ALL
SELECT 'gender_summary', region, join_scope, count(*)
FROM gender_summary
WHERE contains(lower(region), 'corse')
GROUP BY region, join_scope
UNION ALL
SELECT 'gender_comparison', NULL, status, count(_merge)
FROM unnest(['both', 'left_only', 'right_only']) AS statuses (status)
LEFT JOIN gender_comparison ON _merge = status
GROUP BY status
