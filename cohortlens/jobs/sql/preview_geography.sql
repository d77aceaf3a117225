FROM geography ORDER BY ALL NULLS LAST LIMIT 20
