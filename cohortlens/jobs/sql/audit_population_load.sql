SELECT is_drom, count(*) AS nb_rows FROM population_wide GROUP BY ALL
