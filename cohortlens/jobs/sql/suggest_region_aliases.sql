-- uses: population_by_region_age stage_enrolments
WITH known AS (SELECT DISTINCT region AS suggestion FROM population_by_region_age),
unmatched AS (
    SELECT region, count(*) AS nb_rows FROM stage_enrolments ANTI JOIN known ON region = suggestion GROUP BY region
)
SELECT region, nb_rows, suggestion, levenshtein(narrow_region, narrow_suggestion)::INTEGER AS distance
FROM unmatched
LEFT JOIN LATERAL (
    -- The distance function works on bytes, so each pair is first rewritten with one byte per character.
    SELECT
        suggestion,
        array_to_string(list_distinct(string_split(lower(region || suggestion), '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes,
        translate(lower(region), alphabet, bytes) AS narrow_region,
        translate(lower(suggestion), alphabet, bytes) AS narrow_suggestion
    FROM known
    WHERE abs(length(region) - length(suggestion)) <= 3 AND levenshtein(narrow_region, narrow_suggestion) <= 3
) ON true
QUALIFY row_number() OVER (PARTITION BY region ORDER BY distance, suggestion) = 1
