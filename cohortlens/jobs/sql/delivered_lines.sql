-- Whether each line is bad, and whether it is loaded. Numeric fields are listed as (place, least, most).
-- uses: delivered_fields
WITH layouts (delivery, field_count, numbers) AS (
    VALUES
        ('enrolment_csv', 6, []),
        ('geography_csv', 6, [[5, -9, 9]]),
        (
            'population_csv',
            25,
            [[1, -2147483648, 2147483647], [24, -9, 9]]
            || list_transform(range(4, 22), lambda place: [place, -9223372036854775807 - 1, 9223372036854775807])
        )
),
validated AS (
    SELECT
        delivered_fields.*,
        numbers,
        line_no != 1 AND NOT (
            quotes_closed AND len(fields) = field_count AND [] = list_filter(
                numbers,
                lambda n: NOT regexp_full_match(fields[n[1]], '[+-]?[0-9]+')
                    OR (fields[n[1]] != '' AND (try_cast(fields[n[1]] AS BIGINT) BETWEEN n[2] AND n[3]) IS NOT TRUE)
            )
        ) AS is_bad
    FROM delivered_fields JOIN layouts USING (delivery)
)
SELECT
    *,
    delivery = 'population_csv' AND bool_or(is_bad) OVER (PARTITION BY is_resent, delivery, file_name) AS is_aborted,
    line_no != 1 AND NOT is_bad AND NOT is_aborted AS is_loaded
FROM validated
