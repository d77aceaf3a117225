"""Flatten reports into long-format dashboard feeds, with one row per metric value or chart data point.

Each feed reads the marts several times, so pass stored or checkpointed DataFrames. Existing
dashboards filter on the labels defined below.

Feeds obtain each report by calling ``compute(report, *inputs)``. Callers can pass a custom
``compute`` to reuse reports they have already computed.
"""

from collections.abc import Callable
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal, literal_columns
from cohortlens.functions.numbers import gap_points
from cohortlens.operators.reshape import expand_rows, union_all
from cohortlens.plans import reports
from cohortlens.plans.headcounts import with_year_column
from cohortlens.vocabulary import WOMEN

# Source labels: student data, population data, or a comparison of the two.
COHORT = "OC"
POPULATION = "INSEE"
COMPARED = "OC_vs_INSEE"

_DIMENSIONS = {
    "year": "int",
    "region": "string",
    "gender": "string",
    "age_group": "string",
}
_AXIS_TITLES = {
    "year": "Annee",
    "region": "Region",
    "gender": "Genre",
    "age_group": "Tranche age",
}

INDICATOR_ORDER = ("metric_id", *_DIMENSIONS, "-source")
DASHBOARD_ORDER = ("page", "visual", "metric", "series", *_DIMENSIONS)

Compute = Callable[..., DataFrame]


class Indicator(NamedTuple):
    """A headline metric. ``value`` names the report column that holds its values."""

    metric_id: str
    label: str
    source: str = COHORT
    value: str = "nb_etudiants"


class ChartSeries(NamedTuple):
    """A chart series, by default a student count. ``split_by`` produces one series per value of that column."""

    visual: str
    metric: str = "Nombre etudiants"
    name: str = "Nombre etudiants"
    source: str = COHORT
    unit: str = "effectif"
    value: str = "nb_etudiants"
    split_by: str | None = None


def indicator_feed(
    profile: DataFrame, population: DataFrame, compute: Compute = call
) -> DataFrame:
    """Build the feed of eight headline metrics."""
    comparison_df = compute(reports.gender_comparison, profile, population)
    count_indicators = {
        reports.cohort_by_year: Indicator(
            "oc_students_total_year", "Evolution du nombre etudiants OC"
        ),
        reports.cohort_by_gender: Indicator(
            "oc_gender_distribution", "Repartition OC par genre"
        ),
        reports.cohort_by_age: Indicator(
            "oc_age_distribution", "Repartition OC par tranche age"
        ),
        reports.cohort_by_region: Indicator(
            "oc_region_distribution", "Repartition OC par region"
        ),
    }
    return union_all(
        [
            *(
                _build_indicator_rows(compute(report, profile), indicator)
                for report, indicator in count_indicators.items()
            ),
            _build_indicator_rows(
                compute(reports.women_share_vs_population, profile, population),
                Indicator(
                    "women_share_year", "Part des femmes OC", COHORT, "part_f_oc"
                ),
                Indicator(
                    "women_share_year",
                    "Part des femmes INSEE",
                    POPULATION,
                    "part_f_insee",
                ),
            ),
            _build_indicator_rows(
                compute(reports.gap_by_region_gender, comparison_df),
                _build_gap_indicator(
                    "gap_region_gender_mean_points",
                    "Ecart moyen OC vs INSEE (points) par region et genre",
                ),
            ),
            _build_indicator_rows(
                compute(reports.women_gap_by_year, comparison_df).withColumn(
                    "gender", F.lit(WOMEN)
                ),
                _build_gap_indicator(
                    "gap_women_year_points",
                    "Ecart OC vs INSEE femmes (points) par annee",
                ),
            ),
            _build_indicator_rows(
                compute(reports.absolute_gap_by_year, comparison_df),
                _build_gap_indicator(
                    "gap_abs_year_points",
                    "Ecart absolu moyen OC vs INSEE (points) par annee",
                    "ecart_abs",
                ),
            ),
        ]
    )


def build_overview_page(
    profile: DataFrame, population: DataFrame, compute: Compute = call
) -> DataFrame:
    """Build chart rows for the student count trend and the national share of women compared with the population."""
    page = "Synthese"
    women_share_df = compute(reports.women_share_vs_population, profile, population)
    share_title = "Evolution repartition femmes OC vs INSEE"
    return union_all(
        [
            _build_chart_rows(
                page,
                compute(reports.cohort_by_year, profile),
                "year",
                ChartSeries("Evolution nombre etudiants OC"),
            ),
            _build_chart_rows(
                page,
                women_share_df.withColumn(
                    "ecart_points", gap_points("part_f_oc", "part_f_insee")
                ),
                "year",
                ChartSeries(
                    share_title,
                    "Part femmes",
                    "Part femmes OC",
                    COHORT,
                    "ratio",
                    "part_f_oc",
                ),
                ChartSeries(
                    share_title,
                    "Part femmes",
                    "Part femmes INSEE",
                    POPULATION,
                    "ratio",
                    "part_f_insee",
                ),
                _build_gap_series(
                    "Ecart femmes OC vs INSEE par annee",
                    "Ecart femmes",
                    name="Ecart femmes OC vs INSEE",
                ),
            ),
        ]
    )


def build_gender_age_page(profile: DataFrame, compute: Compute = call) -> DataFrame:
    """Build chart rows for student counts by gender, by age group, and by age group and year."""
    page = "Genre et age"
    gender_df = compute(reports.cohort_by_gender_with_unknown, profile)
    trend_series = ChartSeries(
        "Evolution etudiants par age et annee", split_by="age_group"
    )
    return union_all(
        [
            _build_chart_rows(
                page, gender_df, "gender", ChartSeries("Repartition genre OC")
            ),
            _build_chart_rows(
                page,
                compute(reports.cohort_by_age, profile),
                "age_group",
                ChartSeries("Repartition age OC"),
            ),
            _build_chart_rows(
                page, compute(reports.age_share_by_year, profile), "year", trend_series
            ),
        ]
    )


def build_territories_page(
    profile: DataFrame, population: DataFrame, compute: Compute = call
) -> DataFrame:
    """Build chart rows per region: student count, student and population shares, their gap, and gaps by gender."""
    page = "Territoires"
    share_title = "Part OC vs INSEE par region"
    gender_gaps_df = compute(
        reports.gap_by_region_gender,
        compute(reports.gender_comparison, profile, population),
    )
    heatmap_series = _build_gap_series(
        "Heatmap ecart region genre", "Ecart regional genre", split_by="gender"
    )
    return union_all(
        [
            _build_chart_rows(
                page,
                compute(reports.cohort_by_region, profile),
                "region",
                ChartSeries("Repartition region OC"),
            ),
            _build_chart_rows(
                page,
                compute(reports.region_representation, profile, population),
                "region",
                ChartSeries(
                    share_title, "Part regionale", "Part OC", COHORT, "ratio", "part_oc"
                ),
                ChartSeries(
                    share_title,
                    "Part regionale",
                    "Part INSEE",
                    POPULATION,
                    "ratio",
                    "part_insee",
                ),
                _build_gap_series(
                    "Ecart OC vs INSEE par region",
                    "Ecart regional",
                    name="Ecart OC vs INSEE",
                ),
            ),
            _build_chart_rows(page, gender_gaps_df, "region", heatmap_series),
        ]
    )


def dashboard_feed(
    profile: DataFrame, population: DataFrame, compute: Compute = call
) -> DataFrame:
    """Union the chart rows of all three dashboard pages."""
    return union_all(
        [
            build_overview_page(profile, population, compute),
            build_gender_age_page(profile, compute),
            build_territories_page(profile, population, compute),
        ]
    )


def _build_gap_indicator(
    metric_id: str, label: str, value_col: str = "ecart_points"
) -> Indicator:
    return Indicator(metric_id, label, COMPARED, value_col)


def _build_gap_series(visual: str, metric: str, **series_kwargs: str) -> ChartSeries:
    return ChartSeries(
        visual,
        metric,
        source=COMPARED,
        unit="points",
        value="ecart_points",
        **series_kwargs,
    )


def _build_indicator_rows(report_df: DataFrame, *indicators: Indicator) -> DataFrame:
    report_df = with_year_column(report_df)
    row_exprs = (
        literal_columns(metric_id=indicator.metric_id, metric_label=indicator.label)
        | _build_dimension_exprs(report_df)
        | {"source": literal(indicator.source), "value": f"double({indicator.value})"}
        for indicator in indicators
    )
    return expand_rows(report_df, [], row_exprs)


def _build_chart_rows(
    page: str, report_df: DataFrame, axis_col: str, *all_series: ChartSeries
) -> DataFrame:
    report_df = with_year_column(report_df)
    row_exprs = (
        literal_columns(page=page, visual=series.visual, metric=series.metric)
        | {"series": series.split_by or literal(series.name)}
        | literal_columns(
            source=series.source, unit=series.unit, x_field=_AXIS_TITLES[axis_col]
        )
        | {
            "x_value": f"string({axis_col})",
            **_build_dimension_exprs(report_df),
            "value": f"double({series.value})",
        }
        for series in all_series
    )
    return expand_rows(report_df, [], row_exprs)


def _build_dimension_exprs(report_df: DataFrame) -> dict[str, str]:
    """Return a SQL expression per feed dimension: the report's column if present, otherwise a typed null."""
    return {
        name: name if name in report_df.columns else f"CAST(NULL AS {dtype})"
        for name, dtype in _DIMENSIONS.items()
    }
