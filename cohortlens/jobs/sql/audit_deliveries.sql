-- uses: delivered_lines
SELECT
    delivery,
    file_name,
    count(*) FILTER (line_no != 1) AS nb_lines,
    count(*) FILTER (is_bad) AS nb_bad,
    min(line_no) FILTER (is_bad) AS first_bad_line,
    count(*) FILTER (is_loaded) AS nb_loadable,
    if(bool_or(is_aborted), 'aborted', if(nb_bad > 0, 'partial', 'complete')) AS status
FROM delivered_lines
WHERE NOT is_resent
GROUP BY delivery, file_name
