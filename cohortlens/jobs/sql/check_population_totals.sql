SELECT year, department_code, test[1] AS rule, test[2] AS column_name, test[3] AS stated, test[4] AS expected
FROM (
    SELECT year, department_code, unnest([
        ('band_sum', 'ensemble_total', ensemble_total,
            ensemble_0_19 + ensemble_20_39 + ensemble_40_59 + ensemble_60_74 + ensemble_75_plus),
        ('band_sum', 'hommes_total', hommes_total,
            hommes_0_19 + hommes_20_39 + hommes_40_59 + hommes_60_74 + hommes_75_plus),
        ('band_sum', 'femmes_total', femmes_total,
            femmes_0_19 + femmes_20_39 + femmes_40_59 + femmes_60_74 + femmes_75_plus),
        ('gender_sum', 'ensemble_0_19', ensemble_0_19, hommes_0_19 + femmes_0_19),
        ('gender_sum', 'ensemble_20_39', ensemble_20_39, hommes_20_39 + femmes_20_39),
        ('gender_sum', 'ensemble_40_59', ensemble_40_59, hommes_40_59 + femmes_40_59),
        ('gender_sum', 'ensemble_60_74', ensemble_60_74, hommes_60_74 + femmes_60_74),
        ('gender_sum', 'ensemble_75_plus', ensemble_75_plus, hommes_75_plus + femmes_75_plus),
        ('gender_sum', 'ensemble_total', ensemble_total, hommes_total + femmes_total)
    ]) AS test
    FROM population_wide
)
WHERE stated != expected
