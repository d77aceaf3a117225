-- uses: cleaned_enrolments
WITH batches AS (
    SELECT year(recorded_utc)::INTEGER AS batch_year, count(*) AS rows_read, count(rejection) AS rows_rejected
    FROM cleaned_enrolments
    GROUP BY ALL
),
first_seen AS (
    SELECT user_id, (year_path_started, region, age_group, gender) AS cell, year(min(recorded_utc)) AS batch_year
    FROM cleaned_enrolments
    WHERE rejection IS NULL
    GROUP BY ALL
)
SELECT
    batches.*,
    count(user_id) AS rows_inserted,
    count(DISTINCT cell) AS cells_changed,
    (sum(count(user_id)) OVER (ORDER BY batch_year))::BIGINT AS rows_stored
FROM batches LEFT JOIN first_seen USING (batch_year)
GROUP BY batch_year, rows_read, rows_rejected
