"""Analyst reports, computed from raw tables or warehouse marts. Student totals are sums of per-cell counts."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.inputs import Source, read_population, read_profile, read_summary
from cohortlens.plans import reports
from cohortlens.plans.reports import in_order
from cohortlens.vocabulary import DECLARED_GENDERS


def clean_report_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort and population mart cells with region names normalised for reporting."""
    return reports.clean_report_cells(
        read_profile(spark, source), read_population(spark, source)
    )


def cohort_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per start year."""
    return in_order(reports.cohort_by_year, read_profile(spark, source))


def cohort_by_year_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per start year and gender, including undeclared gender."""
    return in_order(reports.cohort_by_year_gender, read_profile(spark, source))


def cohort_by_year_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per start year and region, sorted by descending count within each year."""
    return in_order(reports.cohort_by_year_region, read_profile(spark, source))


def cohort_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count women and men across all years, with their shares of students who declared a gender."""
    return in_order(
        reports.cohort_by_gender, read_profile(spark, source, DECLARED_GENDERS)
    )


def cohort_by_gender_with_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per gender across all years, including undeclared, with their shares of all students."""
    return in_order(reports.cohort_by_gender_with_unknown, read_profile(spark, source))


def cohort_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per age band across all years, sorted by descending count."""
    return in_order(reports.cohort_by_age, read_profile(spark, source))


def cohort_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per region across all years, sorted by descending count."""
    return in_order(reports.cohort_by_region, read_profile(spark, source))


def gender_share_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shares of women and men within each start year."""
    return in_order(
        reports.gender_share_by_year, read_profile(spark, source, DECLARED_GENDERS)
    )


def age_share_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each age band's share within each start year, to track shifts in the age distribution."""
    return in_order(reports.age_share_by_year, read_profile(spark, source))


def age_share_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot students with a declared gender by year and age band, as counts and percentages."""
    return reports.build_age_share_matrix(read_profile(spark, source, DECLARED_GENDERS))


def population_by_year_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the national population per year and gender."""
    return in_order(reports.population_by_year_gender, read_population(spark, source))


def gender_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare student and population gender shares per year and region, with nulls for a missing side."""
    return reports.gender_comparison(*_read_gender_gap_inputs(spark, source))


def women_share_vs_population(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the national share of women among students and in the population, per year."""
    return in_order(
        reports.women_share_vs_population, *_read_gender_gap_inputs(spark, source)
    )


def gender_gap_overall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each gender's share of students minus its share of the population, across all years."""
    return reports.gender_gap_overall(*_read_gender_gap_inputs(spark, source))


def region_representation(spark: SparkSession, source: Source) -> DataFrame:
    """Rank regions from most over-represented to most under-represented among students."""
    return in_order(
        reports.region_representation,
        read_profile(spark, source),
        read_population(spark, source),
    )


def summary_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the gender summary to one row per year."""
    return in_order(reports.summary_by_year, read_summary(spark, source))


def women_gap_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Average the gap in the share of women across regions, per year."""
    return in_order(reports.women_gap_by_year, gender_comparison(spark, source))


def absolute_gap_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean absolute regional gender gap per year."""
    return in_order(reports.absolute_gap_by_year, gender_comparison(spark, source))


def gap_by_region_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Average each region's gender gaps across years, for the heat map."""
    return reports.gap_by_region_gender(gender_comparison(spark, source))


def _read_gender_gap_inputs(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return read_profile(spark, source, DECLARED_GENDERS), read_population(spark, source)
