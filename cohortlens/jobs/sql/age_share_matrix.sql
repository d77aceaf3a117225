-- uses: unified_mart
WITH bands AS (
    SELECT
        year,
        age_group,
        sum(nb_etudiants)::DOUBLE AS "count",
        100 * "count" / sum("count") OVER (PARTITION BY year) AS pct
    FROM unified_mart
    GROUP BY year, age_group
)
SELECT
    year,
    measure,
    max(figure) FILTER (age_group = '20-24 ans') AS age_20_24,
    max(figure) FILTER (age_group = '25-29 ans') AS age_25_29,
    max(figure) FILTER (age_group = '30-34 ans') AS age_30_34,
    max(figure) FILTER (age_group = '35-39 ans') AS age_35_39,
    max(figure) FILTER (age_group = '40-44 ans') AS age_40_44,
    max(figure) FILTER (age_group = '45-49 ans') AS age_45_49,
    max(figure) FILTER (age_group = '50-54 ans') AS age_50_54,
    max(figure) FILTER (age_group = '55-59 ans') AS age_55_59,
    max(figure) FILTER (age_group = '60 ans ou plus') AS age_60_plus
FROM bands UNPIVOT (figure FOR measure IN ("count", pct))
GROUP BY year, measure
