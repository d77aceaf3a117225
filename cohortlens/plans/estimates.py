"""Estimated metrics: HyperLogLog distinct counts, a linear trend forecast and two logistic regression models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal, literal_map
from cohortlens.functions.numbers import rounded_ratio
from cohortlens.operators.grid import Grid
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.logistic import fit_logistic
from cohortlens.operators.reshape import union_all
from cohortlens.plans.headcounts import YEAR_REGION_KEYS, with_year_column
from cohortlens.plans.students import YEAR_MASKS, build_active_year_bitmasks
from cohortlens.session import checkpoint
from cohortlens.vocabulary import (
    MEN,
    STUDENT_BANDS,
    STUDENT_GENDERS,
    UNDECLARED,
    WOMEN,
    YEARS,
)

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# Ridge penalty equivalent to a prior standard deviation of 0.1 log-odds for a region's effect on returning.
RETURN_REGION_PENALTY = 100.0


def student_sketches(accepted_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the students per year and region, without shuffling enrolment rows."""
    # Hash the id first because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION)
    return (
        with_year_column(accepted_df)
        .groupBy(*YEAR_REGION_KEYS)
        .agg(sketch.alias("sketch"))
    )


def approx_distinct_students(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct students per year and region, per year, per region and overall. Null keys mark rollup rows."""
    merged_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "approx_students"
    )
    cells_df = sketches_df.select(
        *YEAR_REGION_KEYS, F.hll_sketch_estimate("sketch").alias("approx_students")
    )
    return union_all(
        [
            cells_df,
            *(
                sketches_df.groupBy(*by).agg(merged_estimate)
                for by in (["year"], ["region"], [])
            ),
        ]
    )


def forecast_enrolments(yearly_df: DataFrame) -> DataFrame:
    """Fit a least-squares trend per region to ``students.count_yearly_students`` and forecast next year's students.

    ``backtest_error`` is the error of the same method when the last known year is held out.
    """
    last_year, next_year = YEARS[-1], YEARS[-1] + 1
    forecast_sql, divisor = _build_trend_forecast_sql(YEARS, next_year)
    fitted_sql, _ = _build_trend_forecast_sql(YEARS, last_year)
    backtest_sql, backtest_divisor = _build_trend_forecast_sql(YEARS[:-1], last_year)
    error_sql = (
        f"greatest({backtest_sql}, 0) - {backtest_divisor} * students_{last_year}"
    )
    return yearly_df.select(
        "region",
        rounded_ratio(f"{forecast_sql} - {fitted_sql}", divisor, places=2).alias(
            "slope"
        ),
        rounded_ratio(f"greatest({forecast_sql}, 0)", divisor, places=2).alias(
            f"forecast_{next_year}"
        ),
        rounded_ratio(error_sql, backtest_divisor, places=2).alias("backtest_error"),
    )


def _build_trend_forecast_sql(
    years: Sequence[int], target_year: int
) -> tuple[str, str]:
    """Return SQL for the integer numerator and divisor of the linear fit over ``years``, evaluated at ``target_year``."""
    num_years, year_sum = len(years), sum(years)
    centred = {year: num_years * year - year_sum for year in years}
    sum_squares = sum(offset**2 for offset in centred.values())
    weights = {
        year: sum_squares + num_years * offset * (num_years * target_year - year_sum)
        for year, offset in centred.items()
    }
    return (
        f"({' + '.join(f'{weight} * students_{year}' for year, weight in weights.items())})",
        str(num_years * sum_squares),
    )


def impute_women_share(profile_df: DataFrame) -> DataFrame:
    """Estimate the share of women per year and region, weighting undeclared students by their probability of being women.

    The probability is fitted on students with a declared gender, by year, age band and region. No individual
    is assigned a gender. ``profile_df`` is read three times, so pass a stored or checkpointed DataFrame.
    """
    women, men, unknown = (
        f"IF(gender = {literal(gender)}, nb_etudiants, 0)"
        for gender in (WOMEN, MEN, UNDECLARED)
    )
    if profile_df.selectExpr(f"sum({women}) > 0 AND sum({men}) > 0").first()[0]:
        factors = Grid({"year_path_started": YEARS, "age_group": STUDENT_BANDS})
        scored_df = fit_logistic(
            profile_df, factors, "region", trials=f"{women} + {men}", successes=women
        ).score(profile_df)
    else:
        scored_df = profile_df.withColumn("probability", F.lit(None).cast("double"))
    sums_df = (
        with_year_column(scored_df)
        .groupBy(*YEAR_REGION_KEYS)
        .agg(
            F.expr("sum(nb_etudiants) AS nb_rows"),
            F.expr(f"sum({women}) AS nb_women"),
            F.expr(f"sum({unknown}) AS nb_unknown"),
            F.expr(f"sum({women}) + sum({unknown} * probability) AS expected_women"),
        )
    )
    return sums_df.withColumn("women_share", F.expr("expected_women / nb_rows"))


def label_returns(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows before the last year, labelled with whether the student ``returned`` the next year.

    ``staged_df`` is read more than once, so pass a stored or checkpointed DataFrame.
    """
    # Only students active in two consecutive years can have returned. They are a minority, so filter before the join.
    returning_df = checkpoint(
        build_active_year_bitmasks(staged_df).filter(
            "(footprint & shiftright(footprint, 1)) != 0"
        )
    )
    next_year_masks = literal_map({year: YEAR_MASKS[year + 1] for year in YEARS[:-1]})
    joined_df = lookup_join(
        staged_df.filter(F.col("year_path_started") < YEARS[-1]),
        returning_df,
        ["user_id"],
    )
    has_returned = (
        f"(coalesce(footprint, 0) & {next_year_masks}[year_path_started]) != 0"
    )
    return joined_df.selectExpr(*staged_df.columns, f"{has_returned} AS returned")


def predict_return(labelled_df: DataFrame) -> DataFrame:
    """Predict the ``probability`` of returning for each row of the last labelled year, training on earlier years.

    The model is a logistic regression on age band, gender and region. ``labelled_df`` is the output
    of ``label_returns`` and is read twice, so pass a stored or checkpointed DataFrame.
    """
    is_holdout = F.col("year_path_started") == YEARS[-2]
    model = fit_logistic(
        labelled_df.filter(~is_holdout),
        Grid({"age_group": STUDENT_BANDS, "gender": STUDENT_GENDERS}),
        "region",
        trials="1",
        successes="int(returned)",
        group_penalty=RETURN_REGION_PENALTY,
        intercept_penalty=1.0,
    )
    return model.score(
        labelled_df.filter(is_holdout).select(
            "user_id", "age_group", "gender", "region", "returned"
        )
    )
