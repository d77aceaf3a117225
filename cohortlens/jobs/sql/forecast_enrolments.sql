-- uses: regional_growth
SELECT
    region,
    round(regr_slope(nb_etudiants, year), 2) + 0.0 AS slope,
    round(greatest(regr_intercept(nb_etudiants, year - 2026), 0), 2) + 0.0 AS forecast_2026,
    round(
        greatest(regr_intercept(nb_etudiants, year - 2025) FILTER (year < 2025), 0) - arg_max(nb_etudiants, year), 2
    ) + 0.0 AS backtest_error
FROM regional_growth
GROUP BY region
