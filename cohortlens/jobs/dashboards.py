"""Dashboard jobs: feeds, pages, and filtered exports and version diffs of the unified mart."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_timestamp_literal
from cohortlens.jobs.inputs import (
    Source,
    read_accepted,
    read_population,
    read_profile,
    read_unified,
)
from cohortlens.operators.diff import diff_versions
from cohortlens.operators.ranking import sort_by
from cohortlens.plans import feeds, marts
from cohortlens.plans.headcounts import count_students_by_version
from cohortlens.session import checkpoint, checkpoint_all, run_concurrently
from cohortlens.sources import exports
from cohortlens.sources.warehouse import Warehouse

VERSIONED_MART = "unified_mart_versions"


def indicator_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export eight headline metrics as one long-format table, in plain and French CSV."""
    feed = sort_by(
        feeds.indicator_feed(*_load_marts(spark, source)), *feeds.INDICATOR_ORDER
    )
    return _export_feed(Warehouse(spark, output_dir), "indicator_feed", feed)


def dashboard_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the data points of all dashboard charts as one long-format table, in plain and French CSV."""
    feed = sort_by(
        feeds.dashboard_feed(*_load_marts(spark, source)), *feeds.DASHBOARD_ORDER
    )
    return _export_feed(Warehouse(spark, output_dir), "dashboard_feed", feed)


def dashboard_page_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return chart data for the overview page: the student trend and the share of women versus the population."""
    return feeds.build_overview_page(*_load_marts(spark, source))


def dashboard_page_gender_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return chart data for the gender and age page."""
    return feeds.build_gender_age_page(checkpoint(read_profile(spark, source)))


def dashboard_page_territories(spark: SparkSession, source: Source) -> DataFrame:
    """Return chart data for the regional page: counts, shares, gaps and the heat map."""
    return feeds.build_territories_page(*_load_marts(spark, source))


def slice_unified_mart(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    years: Sequence[int] | None = (2024, 2025),
    regions: Sequence[str] | None = ("Île-de-France", "Grand Est", "DROM"),
    genders: Sequence[str] | None = ("F",),
    age_groups: Sequence[str] | None = None,
) -> DataFrame:
    """Export the rows of the unified mart that match the dashboard's four filters.

    ``None`` disables a filter. Totals and shares still refer to the unfiltered mart.
    """
    mart = read_unified(spark, source)
    filtered_df = marts.filter_mart(
        mart, year=years, region=regions, gender=genders, age_group=age_groups
    )
    folder = Warehouse(spark, output_dir).export(
        "unified_mart_selection_csv", filtered_df
    )
    return exports.read_csv(spark, folder, filtered_df.schema)


def export_version_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the unified mart cells added or changed by enrolments recorded since ``cutoff``.

    The mart as of the cutoff and the current mart are published as two versions of one table.
    """
    accepted = read_accepted(spark, data_dir)
    version_filters = {
        "old": F.col("recorded_at") < utc_timestamp_literal(cutoff),
        "new": F.lit(True),
    }
    headcounts, population = checkpoint_all(
        count_students_by_version(accepted, version_filters),
        read_population(spark, data_dir),
    )
    warehouse = Warehouse(spark, output_dir)
    old, new = (
        warehouse.publish(
            VERSIONED_MART,
            marts.unified_mart(
                headcounts.filter(F.col("version") == version), population
            ),
        )
        for version in version_filters
    )
    return diff_versions(
        old,
        new,
        marts.CELL_KEYS,
        shown=["nb_etudiants", "gap_femmes_pct", "ecart_representation"],
    )


def _load_marts(spark: SparkSession, source: Source) -> list[DataFrame]:
    return checkpoint_all(read_profile(spark, source), read_population(spark, source))


def _export_feed(warehouse: Warehouse, name: str, feed: DataFrame) -> DataFrame:
    feed = checkpoint(feed)
    export_tasks = (
        partial(warehouse.export, f"{name}_{d.name}", feed, d)
        for d in (exports.PLAIN, exports.FRENCH)
    )
    run_concurrently(warehouse.spark, *export_tasks)
    return feed
