-- uses: unified_mart
FROM unified_mart
WHERE year IN (2024, 2025) AND region IN ('Île-de-France', 'Grand Est', 'DROM') AND gender = 'F'
