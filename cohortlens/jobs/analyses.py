"""Analysis jobs: representativeness, distinct student counts, trends and estimates."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.inputs import (
    Source,
    read_accepted,
    read_headcounts,
    read_population,
    read_profile,
    read_staged,
)
from cohortlens.plans import anonymity, estimates, representation, students
from cohortlens.session import checkpoint, default_settings
from cohortlens.sources import sizing
from cohortlens.sources.tables import read_table, table_path
from cohortlens.sources.warehouse import Warehouse
from cohortlens.vocabulary import DECLARED_GENDERS

# By default Spark falls back to sort-based aggregation at 128 sketches per task. 8192 use at most 128 MiB.
_SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"}


def penetration_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute students per 100 inhabitants by year and region."""
    return representation.compute_penetration_by_region(
        read_headcounts(spark, data_dir), read_population(spark, data_dir)
    )


def adult_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute penetration, shares and gaps by year, region, adult band and gender, counting each inhabitant once."""
    headcounts_df = read_headcounts(spark, data_dir, DECLARED_GENDERS)
    return representation.adult_representation(
        headcounts_df, read_population(spark, data_dir)
    )


def age_representation(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the adult age bands that are over- or under-represented among students."""
    return representation.compute_age_representation(
        read_profile(spark, source), read_population(spark, source)
    )


def recruitment_targets(
    spark: SparkSession, data_dir: str, per_year: int = 10
) -> DataFrame:
    """Return each year's region, age and gender groups with the largest student shortfall for their population."""
    return representation.recruitment_targets(
        _load_adult_cells(spark, data_dir), per_year
    )


def representativeness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each year's student distribution differs from the adult population by region, age and gender."""
    return representation.compute_representativeness_index(
        _load_adult_cells(spark, data_dir)
    )


def rake_student_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that fit each year's students to the adult region, age and gender marginals."""
    return representation.rake_student_weights(_load_adult_cells(spark, data_dir))


def enrolment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolment records, rather than distinct students, by year, region, age band and gender."""
    return students.count_enrolments(read_table(spark, data_dir, "enrolments"))


def distinct_students_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct student counts for every combination of the dashboard's four filters."""
    cube_df = students.distinct_students_cube(read_accepted(spark, data_dir))
    path = table_path(data_dir, "enrolments")
    if not sizing.is_large(spark, path):
        return cube_df
    # Shuffle settings apply at execution time, so materialise the cube of a large table inside this block.
    with sizing.small_shuffle_tasks(spark, path):
        return checkpoint(cube_df)


def students_in_several_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students counted more than once in a year because their region, age band or gender varies."""
    return students.find_students_in_multiple_cells(read_accepted(spark, data_dir))


def gender_nonresponse(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gender non-response by year and region, and the resulting bounds on the share of women."""
    return students.gender_nonresponse(read_profile(spark, source))


def returning_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each year's new students start another course in each subsequent year."""
    return students.count_returning_students(read_accepted(spark, data_dir))


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student counts by region and year, with year-over-year change and rank."""
    return students.regional_growth(
        checkpoint(students.count_yearly_students(read_accepted(spark, data_dir)))
    )


def forecast_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's student count per region from a linear trend, and report the backtest error."""
    return estimates.forecast_enrolments(
        students.count_yearly_students(read_accepted(spark, data_dir))
    )


def approx_distinct_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cardinality sketch per year and region, and use the sketches to estimate distinct students and totals."""
    sketches_df = estimates.student_sketches(read_accepted(spark, data_dir))
    with default_settings(spark, _SKETCH_SETTINGS):
        published_df = Warehouse(spark, output_dir).publish(
            "student_sketches", sketches_df
        )
    return estimates.approx_distinct_students(published_df)


def impute_women_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of women by year and region, imputing undeclared gender at the aggregate level only."""
    return estimates.impute_women_share(checkpoint(read_profile(spark, data_dir)))


def predict_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's probability of starting another course the next year, for a held-out year."""
    labelled_df = estimates.label_returns(checkpoint(read_staged(spark, data_dir)))
    return estimates.predict_return(checkpoint(labelled_df))


def _load_adult_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        representation.filter_populated_cells(adult_representation(spark, data_dir))
    )


def release_anonymous_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    least_people: int = 5,
) -> DataFrame:
    """Export the staged records without IDs, generalised for k-anonymity, and return the resulting groups.

    Each released profile is shared by at least ``least_people`` students. The number of records
    suppressed because no generalisation could protect them is published as ``withheld_records``.
    """
    release = anonymity.anonymise_profiles(read_accepted(spark, data_dir), least_people)
    with Warehouse(spark, output_dir).together() as transaction:
        transaction.export(
            "anonymous_cohort_csv", anonymity.expand_released_records(release.groups)
        )
        transaction.publish("withheld_records", release.withheld)
    return release.groups
