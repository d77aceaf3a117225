"""Standalone jobs for the seven models. Staging models are not materialised; the others overwrite their table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.inputs import (
    read_population,
    read_profile,
    read_staged,
    read_summary,
    read_unified,
)
from cohortlens.plans import marts, staging
from cohortlens.session import checkpoint
from cohortlens.sources.tables import read_table
from cohortlens.sources.warehouse import Warehouse, write_table


def stage_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise enrolment labels, filter to the scope of the study and deduplicate."""
    return read_staged(spark, data_dir)


def stage_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide population table to one row per count, with normalised regions and age bands."""
    return staging.stage_population(read_table(spark, data_dir, "population_wide"))


def reconcile_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join staged enrolments to their population cells, keeping unmatched rows from both sides."""
    population = checkpoint(read_population(spark, data_dir))
    with Warehouse(spark, output_dir).draft("reconcile_cohort") as folder:
        students = write_table(
            marts.join_students_to_population(read_staged(spark, data_dir), population),
            folder,
        )
        # Find unmatched cells using the rows just written, to avoid a second scan of the enrolments.
        marts.find_unmatched_population_cells(
            population, students, students.dtypes
        ).write.mode("append").parquet(folder)
    return spark.read.schema(students.schema).parquet(folder)


def cohort_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish distinct student counts per start year, region, age band and gender."""
    return Warehouse(spark, output_dir).publish(
        "cohort_profile", read_profile(spark, data_dir)
    )


def population_by_region_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the population per year, region, age band and gender, summed over departments."""
    return Warehouse(spark, output_dir).publish(
        "population_by_region_age", read_population(spark, data_dir)
    )


def gender_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the gender breakdown of students and of the population, per year and region."""
    return Warehouse(spark, output_dir).publish(
        "gender_summary", read_summary(spark, data_dir)
    )


def unified_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main mart: each cohort cell with its population, regional totals and gaps."""
    return Warehouse(spark, output_dir).publish(
        "unified_mart", read_unified(spark, data_dir)
    )
