FROM geography WHERE department_code || region_name IS NULL
