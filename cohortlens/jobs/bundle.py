"""Export all reports as one bundle, in the file formats that analysts' tools already read."""

from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal
from cohortlens.jobs.inputs import Source, read_marts
from cohortlens.operators.ranking import sort_by
from cohortlens.operators.reshape import create_empty_df, union_all
from cohortlens.plans import feeds, reports
from cohortlens.plans.reports import in_order
from cohortlens.session import checkpoint, checkpoint_all, run_concurrently
from cohortlens.sources import exports, storage
from cohortlens.sources.warehouse import Warehouse

BUNDLE = "report_bundle"


class _OutputFormat(NamedTuple):
    """File name template and CSV dialect of a bundle output. A ``None`` dialect means Parquet."""

    file_name: str
    dialect: exports.CsvDialect | None


_CSV = _OutputFormat("{}.csv", exports.PLAIN)
_FRENCH_CSV = _OutputFormat("{}_pbi.csv", exports.FRENCH)
_BOM_CSV = _OutputFormat("pbi_{}.csv", exports.WITH_BOM)
_PARQUET = _OutputFormat("{}.parquet", None)


class _ReportSpec(NamedTuple):
    """A report's function, input tables, output formats and, if it defines no ordering itself, sort keys."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("profile",)
    formats: tuple[_OutputFormat, ...] = (_BOM_CSV,)
    order: tuple[str, ...] = ()


_PROFILE_AND_POPULATION = ("profile", "population")
_DASHBOARD = "pbi_dashboard_unifie"

# Feeds and reports, keyed by the output names that downstream consumers expect.
_FEEDS = {
    _DASHBOARD: _ReportSpec(
        feeds.dashboard_feed,
        _PROFILE_AND_POPULATION,
        (_CSV, _FRENCH_CSV),
        feeds.DASHBOARD_ORDER,
    ),
    "indicateurs_reproductibles_final": _ReportSpec(
        feeds.indicator_feed,
        _PROFILE_AND_POPULATION,
        (_CSV, _FRENCH_CSV),
        feeds.INDICATOR_ORDER,
    ),
}
_REPORTS = {
    "etudiants_clean": _ReportSpec(reports.with_report_regions, ("profile",), (_CSV,)),
    "insee_clean": _ReportSpec(reports.with_report_regions, ("population",), (_CSV,)),
    "summary_clean": _ReportSpec(reports.with_report_regions, ("summary",), (_CSV,)),
    "comparaison_genre_etudiants_insee": _ReportSpec(
        reports.gender_comparison, _PROFILE_AND_POPULATION, (_CSV, _PARQUET)
    ),
    "trend_etu_year_total": _ReportSpec(reports.cohort_by_year),
    "trend_gender_year_pct": _ReportSpec(reports.gender_share_by_year),
    "women_oc_vs_insee": _ReportSpec(
        reports.women_share_vs_population, _PROFILE_AND_POPULATION
    ),
    "repartition_genre_oc": _ReportSpec(reports.cohort_by_gender),
    "repartition_age_oc": _ReportSpec(reports.cohort_by_age),
    "trend_etu_age_year": _ReportSpec(reports.age_share_by_year),
    "repartition_region_oc": _ReportSpec(reports.cohort_by_region),
    "region_repr": _ReportSpec(reports.region_representation, _PROFILE_AND_POPULATION),
    "gender_pop_active_cmp": _ReportSpec(
        reports.gender_gap_overall, _PROFILE_AND_POPULATION
    ),
    "trend_insee_year_gender": _ReportSpec(
        reports.population_by_year_gender, ("population",)
    ),
    "repartition_genre_oc_all": _ReportSpec(reports.cohort_by_gender_with_unknown),
    "gap_f_year": _ReportSpec(reports.women_gap_by_year, ("comparison",)),
    "gap_abs_year": _ReportSpec(reports.absolute_gap_by_year, ("comparison",)),
    "heat_region_gender": _ReportSpec(reports.gap_by_region_gender, ("comparison",)),
}
_BUNDLE_REPORTS = _REPORTS | _FEEDS


def export_report_bundle(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write every report in its formats to one folder and return a manifest of outputs and row counts.

    The folder fully replaces the previous bundle. Empty reports are skipped.
    """
    folder = _write_bundle(
        Warehouse(spark, output_dir), _compute_reports(*read_marts(spark, source))
    )
    return spark.read.parquet(f"{folder}/manifest")


def report_from_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Add the report bundle to a warehouse using only its stored marts, and read back the dashboard feed.

    Raises ``LookupError`` if a mart is missing from the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    profile, population, summary = read_marts(spark, warehouse)
    report_dfs = _compute_reports(profile, population, summary)
    path = f"{_write_bundle(warehouse, report_dfs)}/{_CSV.file_name.format(_DASHBOARD)}"
    feed = report_dfs[_DASHBOARD]
    return (
        exports.read_csv(spark, path, feed.schema)
        if storage.exists(spark, path)
        else feed.limit(0)
    )


def _compute_reports(
    profile: DataFrame, population: DataFrame, summary: DataFrame
) -> dict[str, DataFrame]:
    """Compute and checkpoint every report and feed. Each mart is read once and each report is computed once."""

    @cache
    def compute_cached(
        report: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        return checkpoint(in_order(report, *inputs))

    profile, population = checkpoint_all(profile, population)
    comparison = compute_cached(reports.gender_comparison, profile, population)
    tables = {
        "profile": profile,
        "population": population,
        "summary": summary,
        "comparison": comparison,
    }
    tasks = (
        partial(compute_cached, report.compute, *map(tables.get, report.inputs))
        for report in _REPORTS.values()
    )
    report_dfs = run_concurrently(profile.sparkSession, *tasks)
    feed_dfs = checkpoint_all(
        *(
            sort_by(
                feed.compute(*map(tables.get, feed.inputs), compute_cached), *feed.order
            )
            for feed in _FEEDS.values()
        )
    )
    return dict(zip(_REPORTS, report_dfs)) | dict(zip(_FEEDS, feed_dfs))


def _write_bundle(warehouse: Warehouse, report_dfs: Mapping[str, DataFrame]) -> str:
    spark = warehouse.spark
    with warehouse.draft(BUNDLE) as folder:
        writes = (
            partial(_write_report, folder, name, report, report_dfs[name])
            for name, report in _BUNDLE_REPORTS.items()
        )
        written = {
            path: dialect
            for outputs in run_concurrently(spark, *writes)
            for path, dialect in outputs.items()
        }
        _build_manifest(spark, written).write.parquet(f"{folder}/manifest")
    return folder


def _write_report(
    folder: str, name: str, report: _ReportSpec, rows: DataFrame
) -> dict[str, exports.CsvDialect | None]:
    """Write a report in each format unless it is empty, and return the paths with their dialects."""
    if rows.isEmpty():
        return {}
    outputs = {
        f"{folder}/{fmt.file_name.format(name)}": fmt.dialect for fmt in report.formats
    }
    for path, dialect in outputs.items():
        if dialect is None:
            rows.write.parquet(path)
        else:
            exports.write_csv(rows, path, dialect)
    return outputs


def _build_manifest(
    spark: SparkSession, written: dict[str, exports.CsvDialect | None]
) -> DataFrame:
    """List each output with its format and the row count obtained by reading it back."""
    counts = [
        create_empty_df(
            spark, {"file_name": "string", "format": "string", "row_count": "bigint"}
        )
    ]
    for dialect in dict.fromkeys(written.values()):
        paths = [path for path in written if written[path] == dialect]
        if dialect is None:
            counts += [_count_parquet_rows(spark, path) for path in paths]
        else:
            counts.append(
                exports.count_csv_rows(spark, paths, dialect).withColumn(
                    "format", F.lit(dialect.name)
                )
            )
    return union_all(counts)


def _count_parquet_rows(spark: SparkSession, path: str) -> DataFrame:
    name = literal(path.rpartition("/")[2])
    return spark.read.parquet(path).selectExpr(
        f"{name} AS file_name", "'parquet' AS format", "count(*) AS row_count"
    )
