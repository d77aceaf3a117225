SELECT * EXCLUDE (recorded_at), count(*) AS row_count FROM enrolments GROUP BY ALL HAVING row_count > 1
