-- uses: gender_comparison
SELECT year, avg(abs(ecart_points)) AS ecart_abs FROM gender_comparison WHERE ecart_points IS NOT NULL GROUP BY year
