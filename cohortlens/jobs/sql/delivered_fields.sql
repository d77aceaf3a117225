-- The fields of every line of the three deliveries: null for an unquoted empty one or the text NULL.
WITH lines AS (
    SELECT false AS is_resent, 'enrolment_csv' AS delivery, * FROM enrolment_csv
    UNION ALL SELECT false, 'geography_csv', * FROM geography_csv
    UNION ALL SELECT false, 'population_csv', * FROM population_csv
    UNION ALL SELECT true, * FROM resent_csv
),
tokens AS (
    SELECT *, regexp_extract_all(line_text || ',', '[ \t]*("([^"]|"")*"[ \t]*|[^", \t][^,]*|),') AS written FROM lines
),
unquoted AS (
    SELECT
        * EXCLUDE (written),
        list_transform(
            list_transform(written, lambda token: trim(left(token, -1), ' ' || chr(9))),
            lambda token: if(token LIKE '"%', replace(left(right(token, -1), -1), '""', '"'), nullif(token, ''))
        ) AS texts,
        coalesce(array_to_string(written, ''), '') = line_text || ',' AS quotes_closed
    FROM tokens
)
SELECT
    * EXCLUDE (texts),
    list_transform(texts, lambda text: if(text = 'NULL' OR (text = '' AND delivery != 'population_csv'), NULL, text))
        AS fields
FROM unquoted
