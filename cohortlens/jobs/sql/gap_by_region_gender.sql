-- uses: gender_comparison
SELECT region, gender, avg(ecart_points) AS ecart_points
FROM gender_comparison
WHERE ecart_points IS NOT NULL
GROUP BY region, gender
