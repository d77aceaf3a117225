-- uses: stage_enrolments
SELECT
    year_path_started AS year,
    region,
    count(*) FILTER (gender = 'F') AS nb_women,
    count(*) FILTER (gender = 'M') AS nb_men,
    count(*) FILTER (gender = 'Non renseigné') AS nb_unknown,
    nb_unknown / count(*) AS unknown_share,
    nb_women / nullif(nb_women + nb_men, 0) AS women_share_declared,
    nb_women / count(*) AS women_share_min,
    (nb_women + nb_unknown) / count(*) AS women_share_max
FROM stage_enrolments
GROUP BY year_path_started, region
