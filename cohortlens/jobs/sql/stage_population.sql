-- uses: region_spellings
WITH counts AS (
    FROM population_wide UNPIVOT (population FOR heading IN (COLUMNS('_(0_19|20_39|40_59|60_74|75_plus)$')))
)
SELECT
    year,
    region_code,
    region_name,
    if(is_drom = 1, 'DROM', coalesce(label, trim(region_name, ' '))) AS region_name_standardized,
    if(
        regexp_matches(heading, '_(60|75)_'), '60+ ans', regexp_replace(heading, '[a-z]+_(\d+)_(\d+)', '\1-\2 ans')
    ) AS age_group_insee,
    MAP {'ensemble': 'ALL', 'hommes': 'M', 'femmes': 'F'}[split_part(heading, '_', 1)] AS gender_insee,
    population,
    is_drom,
    drom_group
FROM counts
LEFT JOIN region_spellings
    ON spelling = trim(region_name, ' ')
    AND label != 'DROM'
    AND (spelling != 'Centre-Val de Loire' OR spelling = region_name)
WHERE year BETWEEN 2022 AND 2025 AND region_name_standardized != ''
