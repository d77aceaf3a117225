-- uses: cleaned_enrolments
WITH counted AS (
    SELECT region, date_trunc('week', recorded_utc)::DATE AS week_start, count(*) AS n
    FROM cleaned_enrolments WHERE rejection IS NULL GROUP BY ALL
),
series AS (
    SELECT region, unnest(generate_series(first_week, last_week, INTERVAL 7 DAYS))::DATE AS week_start
    FROM (
        SELECT region, min(week_start) AS first_week, max(max(week_start)) OVER () AS last_week
        FROM counted GROUP BY region
    )
),
judged AS (
    SELECT region, week_start, coalesce(n, 0) AS nb_rows,
        list(coalesce(n, 0)) OVER (PARTITION BY region ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
            AS history
    FROM series LEFT JOIN counted USING (region, week_start) QUALIFY len(history) = 8
),
measured AS (
    SELECT * EXCLUDE (history), list_median([abs(n - baseline) FOR n IN history]) AS spread
    FROM (SELECT *, list_median(history) AS baseline FROM judged)
)
SELECT *, (nb_rows - baseline) / greatest(spread, sqrt(baseline), 1) AS score, if(score > 0, 'spike', 'drop') AS alert
FROM measured WHERE abs(score) > 4
