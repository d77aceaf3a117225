-- uses: cleaned_enrolments
WITH fates AS (
    SELECT coalesce(rejection, if(row_number() OVER copies = 1, 'kept', 'duplicate')) AS fate
    FROM cleaned_enrolments
    WINDOW copies AS (PARTITION BY rejection, user_id, year_path_started, region, age_group, gender)
)
SELECT outcome, count(fate) AS nb_rows
FROM unnest(
    ['kept', 'duplicate', 'missing_user', 'other_category', 'bad_age_group', 'missing_region', 'bad_year']
) AS outcomes (outcome)
LEFT JOIN fates ON fate = outcome
GROUP BY outcome
