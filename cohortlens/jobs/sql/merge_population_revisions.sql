-- uses: enrich_population
WITH winners AS (
    SELECT * EXCLUDE (revision_id, published_at, lookup_status)
    FROM enrich_population JOIN (SELECT revision_id, published_at FROM population_revisions) USING (revision_id)
    WHERE year IS NOT NULL AND department_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, department_code ORDER BY published_at DESC, revision_id DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM population_wide ANTI JOIN winners USING (year, department_code)
UNION ALL
SELECT
    winners.* EXCLUDE (region_code, region_name, is_drom, drom_group),
    stored.region_code,
    stored.region_name,
    stored.is_drom,
    stored.drom_group,
    'updated'
FROM population_wide AS stored JOIN winners USING (year, department_code)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN population_wide USING (year, department_code)
