-- uses: stage_enrolments age_bands population_by_region_age
SELECT
    students.*,
    cells.* EXCLUDE (gender_label)
        RENAME (region AS insee_region, age_group AS insee_age_group, gender AS insee_gender),
    if(user_id IS NULL, 'insee_only', if(population_insee IS NULL, 'etudiants_only', 'matched')) AS match_status
FROM (FROM stage_enrolments JOIN age_bands USING (age_group)) AS students
FULL JOIN population_by_region_age AS cells
    ON (year_path_started, students.region, age_group_insee, students.gender)
    = (cells.year, cells.region, cells.age_group, cells.gender)
