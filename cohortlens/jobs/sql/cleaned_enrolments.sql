-- Every raw enrolment with harmonised labels, and the reason to reject it, if there is one.
-- uses: region_spellings age_bands
WITH labelled AS (
    SELECT
        trim(user_id, ' ') AS user_id,
        trim(path_category_name, ' ') AS path_category_name,
        regexp_replace(
            regexp_replace(trim(age_group, ' '), '^30 à 34 ans$', '30-34 ans'), '(?s)^60.*', '60 ans ou plus'
        ) AS age_group,
        coalesce(genders.label, 'Non renseigné') AS gender,
        coalesce(region_spellings.label, nullif(trim(region, ' '), '')) AS region,
        if(
            regexp_full_match(year_path_started, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'),
            try_cast(try_cast(trim(year_path_started, ' ') AS DECIMAL(38, 0)) AS INTEGER),
            NULL
        ) AS year_path_started,
        make_timestamp(epoch_us(recorded_at)) AS recorded_utc
    FROM enrolments
    LEFT JOIN (VALUES ('F', 'F'), ('FEMME', 'F'), ('M', 'M'), ('H', 'M'), ('HOMME', 'M')) AS genders (spelling, label)
        ON genders.spelling = upper(trim(gender, ' '))
    LEFT JOIN region_spellings ON region_spellings.spelling = trim(region, ' ')
)
SELECT
    *,
    CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN path_category_name IS DISTINCT FROM 'Data' THEN 'other_category'
        WHEN coalesce(age_group, '') NOT IN (SELECT age_group FROM age_bands) THEN 'bad_age_group'
        WHEN region IS NULL THEN 'missing_region'
        WHEN coalesce(year_path_started, 0) NOT BETWEEN 2022 AND 2025 THEN 'bad_year'
    END AS rejection
FROM labelled
