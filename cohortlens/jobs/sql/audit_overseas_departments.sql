SELECT department_code, department_name, region_name, is_drom, drom_group
FROM population_wide
WHERE department_code IN ('971', '972', '973', '974', '976')
