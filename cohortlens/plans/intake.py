"""Detect anomalies in each region's weekly enrolment counts against a rolling baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.operators.checks import count_rows
from cohortlens.session import checkpoint


def detect_weekly_anomalies(
    accepted: DataFrame, lookback_weeks: int, threshold: float
) -> DataFrame:
    """Return the weeks whose absolute anomaly score exceeds ``threshold``.

    The score is the count's deviation from the median of the previous ``lookback_weeks``, divided
    by their median absolute deviation. The divisor is floored at the Poisson noise (the square
    root of the median) and at 1. A region's series runs from its first non-empty week to the
    last non-empty week of any region, and missing weeks count as 0.

    An empty week with an empty history cannot be an anomaly, so the series are not gap-filled:
    each count is exploded only to the few weeks whose lookback window includes it.
    """
    recorded_week = F.trunc(utc_date(F.col("recorded_at")), "week")
    weekly_counts = checkpoint(
        count_rows(
            accepted.select("region", recorded_week.alias("week")), ["region", "week"]
        )
    )
    lagged = weekly_counts.withColumn(
        "first_week", F.min("week").over(Window.partitionBy("region"))
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks))).alias("lag"))
    week_start = F.date_add("week", 7 * F.col("lag"))
    last_week = weekly_counts.select(F.max("week")).scalar()
    eligible = lagged.filter(
        week_start.between(F.date_add("first_week", 7 * lookback_weeks), last_week)
    )
    current_count, *previous_counts = (
        F.expr(f"sum(IF(lag = {lag}, nb_rows, 0))") for lag in range(lookback_weeks + 1)
    )
    return (
        eligible.groupBy("region", week_start.alias("week_start"))
        .agg(current_count.alias("nb_rows"), F.array(*previous_counts).alias("history"))
        .withColumn("baseline", _median(F.col("history"), lookback_weeks))
        .withColumn(
            "spread",
            _median(
                F.transform("history", lambda count: F.abs(count - F.col("baseline"))),
                lookback_weeks,
            ),
        )
        .withColumn(
            "score",
            F.expr("(nb_rows - baseline) / greatest(spread, sqrt(baseline), 1)"),
        )
        .filter(F.abs("score") > threshold)
        .withColumn("alert", F.expr("IF(score > 0, 'spike', 'drop')"))
        .drop("history")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
