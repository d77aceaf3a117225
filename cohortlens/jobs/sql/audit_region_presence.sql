-- uses: cohort_profile population_by_region_age gender_summary
SELECT model, if(regions IS NULL, 'empty', if(spellings = [], 'not_found', 'found')) AS status, spellings
FROM (
    SELECT *, coalesce(list_sort(list_filter(regions, lambda name: contains(lower(name), 'corse'))), []) AS spellings
    FROM (
        SELECT 'cohort_profile' AS model, list(DISTINCT region) AS regions FROM cohort_profile
        UNION ALL SELECT 'population_by_region_age', list(DISTINCT region) FROM population_by_region_age
        UNION ALL SELECT 'gender_summary', list(DISTINCT region) FROM gender_summary
    )
)
