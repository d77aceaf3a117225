-- uses: gender_comparison
SELECT year, avg(ecart_points) AS ecart_points
FROM gender_comparison
WHERE gender = 'F' AND ecart_points IS NOT NULL
GROUP BY year
