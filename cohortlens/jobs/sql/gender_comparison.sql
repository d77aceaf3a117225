-- uses: clean_report_cells
WITH sides AS (
    SELECT
        side,
        year,
        region,
        gender,
        sum(headcount)::BIGINT AS amount,
        (sum(sum(headcount)) OVER (PARTITION BY side, year, region))::BIGINT AS total
    FROM clean_report_cells
    WHERE gender IN ('F', 'M')
    GROUP BY side, year, region, gender
)
SELECT
    year,
    region,
    gender,
    c.amount AS nb_etudiants,
    c.total AS total_etu_region_annee,
    c.amount / c.total AS part_etudiants,
    if(p.total > 0, p.amount / p.total, NULL) AS part_insee,
    if(c.side IS NULL, 'right_only', if(p.side IS NULL, 'left_only', 'both')) AS _merge,
    100 * (part_etudiants - part_insee) AS ecart_points
FROM (FROM sides WHERE side = 'cohort') AS c
FULL JOIN (FROM sides WHERE side = 'population') AS p USING (year, region, gender)
