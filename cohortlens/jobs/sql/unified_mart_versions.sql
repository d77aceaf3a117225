-- The unified mart of all enrolments ('new') and of those recorded before July 2025 ('old').
-- uses: cleaned_enrolments age_bands population_by_region_age
WITH students AS (
    SELECT version, year_path_started AS year, region, age_group, age_group_insee, gender, path_category_name, user_id
    FROM (
        SELECT *, unnest(if(recorded_utc < TIMESTAMP '2025-07-01', ['old', 'new'], ['new'])) AS version
        FROM cleaned_enrolments
        WHERE rejection IS NULL
    )
    JOIN age_bands USING (age_group)
),
cells AS (
    SELECT
        * EXCLUDE (user_id),
        count(DISTINCT user_id) OVER (PARTITION BY version, year, region, age_group, gender) AS nb_etudiants,
        count(DISTINCT user_id) OVER (PARTITION BY version, year, region, age_group) AS nb_inscrits_tous_genres
    FROM students
),
totals AS (
    SELECT
        *,
        sum(nb_etudiants) OVER place AS n,
        sum(population_insee) OVER place AS p,
        coalesce(sum(nb_etudiants) FILTER (gender = 'F') OVER place, 0) AS nf,
        coalesce(sum(population_insee) FILTER (gender = 'F') OVER place, 0) AS pf
    FROM (SELECT DISTINCT * FROM cells WHERE gender != 'Non renseigné')
    LEFT JOIN (SELECT * EXCLUDE (gender_label) RENAME (age_group AS age_group_insee) FROM population_by_region_age)
        USING (year, region, age_group_insee, gender)
    WINDOW place AS (PARTITION BY version, year, region)
),
-- Each metric is a fraction in its last decimal place, rounded half away from zero in integers.
metrics AS (
    SELECT
        *,
        list_transform(
            [
                [10000 * nf, n],
                [10000 * pf, p],
                [10000 * (nf * p - pf * n), n * p],
                [1000000 * nb_inscrits_tous_genres::HUGEINT, n],
                [1000000 * population_insee::HUGEINT, p],
                [10000 * (nb_inscrits_tous_genres * p - population_insee * n), n * p]
            ],
            lambda f: sign(f[1]) * sign(f[2]) * ((2 * abs(f[1]) + abs(f[2])) // nullif(2 * abs(f[2]), 0))
        ) AS units
    FROM totals
)
SELECT
    * EXCLUDE (n, p, nf, pf, units),
    n::BIGINT AS total_etu_region,
    p::BIGINT AS total_insee_region,
    units[1] / 1e2 AS pct_femmes_etu,
    units[2] / 1e2 AS pct_femmes_insee,
    units[3] / 1e2 AS gap_femmes_pct,
    units[4] / 1e6 AS part_oc,
    units[5] / 1e6 AS part_insee,
    units[6] / 1e2 AS ecart_representation
FROM metrics
