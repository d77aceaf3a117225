WITH described AS (
    SELECT 'enrolments' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE enrolments)
    UNION ALL SELECT 'population_wide', row_number() OVER (), * FROM (DESCRIBE population_wide)
    UNION ALL SELECT 'geography', row_number() OVER (), * FROM (DESCRIBE geography)
),
filled AS (
    SELECT 'enrolments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM enrolments
    UNION ALL BY NAME
    SELECT 'population_wide' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM population_wide
    UNION ALL BY NAME
    SELECT 'geography' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM geography
)
SELECT
    table_name,
    column_name,
    place::INTEGER AS column_no,
    coalesce(MAP {'VARCHAR': 'string', 'INTEGER': 'int'}[column_type], lower(split_part(column_type, ' ', 1)))
        AS data_type,
    row_count,
    row_count - nb_filled AS null_count
FROM filled UNPIVOT (nb_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
JOIN described USING (table_name, column_name)
