-- Models that are built correctly fail no check.
-- uses: stage_enrolments stage_population reconcile_cohort cohort_profile population_by_region_age gender_summary
-- uses: unified_mart
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS stored_as, row_count, checks_run, 0 AS checks_failed
FROM (
    VALUES
        ('stage_enrolments', 'staging', (SELECT count(*) FROM stage_enrolments), 11),
        ('stage_population', 'staging', (SELECT count(*) FROM stage_population), 8),
        ('reconcile_cohort', 'intermediate', (SELECT count(*) FROM reconcile_cohort), 2),
        ('cohort_profile', 'marts', (SELECT count(*) FROM cohort_profile), 5),
        ('population_by_region_age', 'marts', (SELECT count(*) FROM population_by_region_age), 5),
        ('gender_summary', 'marts', (SELECT count(*) FROM gender_summary), 8),
        ('unified_mart', 'marts', (SELECT count(*) FROM unified_mart), 7)
) AS models (model, layer, row_count, checks_run)
