-- uses: clean_report_cells
SELECT region, sum(headcount)::BIGINT AS nb_etudiants FROM clean_report_cells WHERE side = 'cohort' GROUP BY ALL
