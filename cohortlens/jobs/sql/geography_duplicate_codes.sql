SELECT department_code, count(*) AS row_count FROM geography GROUP BY ALL HAVING row_count > 1
