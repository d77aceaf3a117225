-- The students' nine age bands, each with the population band that contains it.
SELECT
    if(age = 60, '60 ans ou plus', format('{}-{} ans', age, age + 4)) AS age_group,
    if(age = 60, '60+ ans', format('{}-{} ans', age // 20 * 20, age // 20 * 20 + 19)) AS age_group_insee
FROM range(20, 65, 5) AS ages (age)
