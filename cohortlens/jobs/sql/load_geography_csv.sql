-- uses: delivered_lines
SELECT
    fields[1] AS department_code,
    fields[2] AS department_name,
    fields[3] AS region_code,
    fields[4] AS region_name,
    fields[5]::INTEGER AS is_drom,
    fields[6] AS drom_group
FROM delivered_lines
WHERE delivery = 'geography_csv' AND is_loaded AND NOT is_resent
