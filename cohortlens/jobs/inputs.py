"""Shared job inputs: models computed from raw tables or read from a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import marts, staging
from cohortlens.plans.headcounts import count_students
from cohortlens.session import checkpoint_all
from cohortlens.sources.tables import read_for_grouping, read_table
from cohortlens.sources.warehouse import Warehouse
from cohortlens.vocabulary import DECLARED_GENDERS

# A directory of raw tables, or a warehouse whose stored marts are read without recomputation.
Source = str | Warehouse


def read_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged enrolments before deduplication, for computations that duplicates do not affect."""
    return staging.get_accepted_enrolments(
        read_for_grouping(spark, data_dir, "enrolments")
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged enrolments."""
    return staging.stage_enrolments(read_for_grouping(spark, data_dir, "enrolments"))


def read_headcounts(
    spark: SparkSession, data_dir: str, genders: Sequence[str] | None = None
) -> DataFrame:
    """Return student headcounts. Pass ``genders`` to filter out all other rows before the shuffle."""
    return count_students(_filter_genders(read_accepted(spark, data_dir), genders))


def read_profile(
    spark: SparkSession, source: Source, genders: Sequence[str] | None = None
) -> DataFrame:
    """Return the cohort mart, optionally filtered to ``genders``."""
    if isinstance(source, Warehouse):
        return _filter_genders(source.read("cohort_profile"), genders)
    return marts.cohort_profile(read_headcounts(spark, source, genders))


def read_population(spark: SparkSession, source: Source) -> DataFrame:
    """Return the population mart."""
    if isinstance(source, Warehouse):
        return source.read("population_by_region_age")
    return marts.population_by_region_age(read_table(spark, source, "population_wide"))


def read_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gender summary."""
    if isinstance(source, Warehouse):
        return source.read("gender_summary")
    return marts.gender_summary(
        read_headcounts(spark, source, DECLARED_GENDERS), read_population(spark, source)
    )


def read_unified(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unified mart."""
    if isinstance(source, Warehouse):
        return source.read("unified_mart")
    return marts.unified_mart(
        read_headcounts(spark, source), read_population(spark, source)
    )


def read_marts(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Return the cohort mart, population mart and gender summary from a single build or scan of the raw tables."""
    if isinstance(source, Warehouse):
        folders = source.locations(
            "cohort_profile", "population_by_region_age", "gender_summary"
        )
        return list(map(source.read_version, folders))
    headcounts, population = checkpoint_all(
        read_headcounts(spark, source), read_population(spark, source)
    )
    return [
        marts.cohort_profile(headcounts),
        population,
        marts.gender_summary(headcounts, population),
    ]


def _filter_genders(df: DataFrame, genders: Sequence[str] | None) -> DataFrame:
    return df if genders is None else df.filter(F.col("gender").isin(*genders))
