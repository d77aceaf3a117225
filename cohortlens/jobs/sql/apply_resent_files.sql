-- uses: delivered_lines
WITH versions AS (
    SELECT delivery, file_name, is_resent,
        list((line_no, line_text) ORDER BY line_no) AS lines, bool_or(is_aborted) AS bad
    FROM delivered_lines GROUP BY ALL
),
actions AS (
    SELECT
        delivery,
        file_name,
        CASE
            WHEN again.lines IS NULL THEN 'kept'
            WHEN again.lines = earlier.lines THEN 'unchanged'
            WHEN again.bad THEN 'refused'
            WHEN earlier.lines IS NULL THEN 'added'
            ELSE 'replaced'
        END AS action
    FROM (FROM versions WHERE NOT is_resent) AS earlier
    FULL JOIN (FROM versions WHERE is_resent) AS again USING (delivery, file_name)
),
copies AS (
    SELECT
        delivery,
        file_name,
        list_transform(
            fields,
            lambda text, place: if(place IN [n[1] FOR n IN numbers], try_cast(text AS BIGINT)::VARCHAR, text)
        ) AS typed,
        count(*) FILTER (NOT is_resent) AS had,
        count(*) FILTER (is_resent = (action IN ('added', 'replaced'))) AS has
    FROM delivered_lines JOIN actions USING (delivery, file_name)
    WHERE is_loaded GROUP BY ALL
)
SELECT
    delivery,
    file_name,
    action,
    coalesce(sum(had), 0)::BIGINT AS rows_before,
    sum(greatest(has - had, 0))::BIGINT AS rows_added,
    sum(greatest(had - has, 0))::BIGINT AS rows_removed,
    coalesce(sum(has), 0)::BIGINT AS rows_after
FROM actions LEFT JOIN copies USING (delivery, file_name) GROUP BY ALL
