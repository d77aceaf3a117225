-- The empty first branch lends the columns their names.
-- uses: delivered_lines
FROM population_wide WHERE false
UNION ALL
SELECT
    f[1]::INTEGER, f[2], f[3],
    n[1], n[2], n[3], n[4], n[5], n[6], n[7], n[8], n[9], n[10], n[11], n[12], n[13], n[14], n[15], n[16], n[17], n[18],
    f[22], f[23], f[24]::INTEGER, f[25]
FROM (
    SELECT fields AS f, fields[4:21]::BIGINT[] AS n
    FROM delivered_lines WHERE delivery = 'population_csv' AND is_loaded AND NOT is_resent
)
