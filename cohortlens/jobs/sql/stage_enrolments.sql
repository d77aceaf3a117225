-- uses: cleaned_enrolments
SELECT DISTINCT * EXCLUDE (recorded_utc, rejection) FROM cleaned_enrolments WHERE rejection IS NULL
