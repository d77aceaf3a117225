-- uses: stage_enrolments
SELECT
    user_id,
    year_path_started,
    count(*) AS nb_cells,
    count(DISTINCT region) AS nb_regions,
    count(DISTINCT age_group) AS nb_age_groups,
    count(DISTINCT gender) AS nb_genders
FROM stage_enrolments
GROUP BY ALL
HAVING nb_cells > 1
