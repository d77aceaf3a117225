"""Load CSV deliveries into landing tables, and keep the population table up to date."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal
from cohortlens.operators.checks import count_rows, find_invalid_rows
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import union_all, union_labelled
from cohortlens.plans import geography, resends
from cohortlens.plans.checks import GEOGRAPHY_KEY_CHECKS
from cohortlens.schemas import POPULATION_WIDE
from cohortlens.session import checkpoint, run_concurrently
from cohortlens.sources import deliveries, exports
from cohortlens.sources.deliveries import DELIVERIES, DeliverySpec
from cohortlens.sources.tables import read_table
from cohortlens.sources.warehouse import Warehouse

MERGED_POPULATION = "merged_population"
RESENT_LOG = "resent_files_log"

logger = logging.getLogger(__name__)


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all three loads and report the total, rejected and loadable line counts per file."""
    summaries = {
        delivery.source: deliveries.summarise_files(
            read_table(spark, data_dir, delivery.source), delivery
        )
        for delivery in DELIVERIES
    }
    return union_labelled("delivery", summaries)


def load_enrolments_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered enrolment files as strings, skipping and counting invalid lines."""
    return _load_delivery(
        Warehouse(spark, output_dir),
        data_dir,
        deliveries.ENROLMENTS,
        lambda landing_df: [],
    )


def load_geography_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the department-to-region lookup, skipping invalid lines, and report duplicate codes and null keys."""

    def build_metrics(landing_df: DataFrame) -> list[DataFrame]:
        return [
            _build_report_metric("repeated_code", landing_df, "department_code").filter(
                "nb_rows > 1"
            ),
            _build_report_metric(
                "null_key", find_invalid_rows(landing_df, GEOGRAPHY_KEY_CHECKS)
            ),
        ]

    return _load_delivery(
        Warehouse(spark, output_dir), data_dir, deliveries.GEOGRAPHY, build_metrics
    )


def load_population_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the population files that have no invalid lines, and report row counts per overseas flag.

    A partially loaded file would silently understate a region's population, so the whole file is rejected.
    """

    def build_metrics(landing_df: DataFrame) -> list[DataFrame]:
        return [_build_report_metric("overseas_flag", landing_df, "is_drom")]

    return _load_delivery(
        Warehouse(spark, output_dir), data_dir, deliveries.POPULATION, build_metrics
    )


def apply_resent_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the three landing tables from corrected and late-arriving files, and log each file's changes.

    Missing tables are loaded first. A resent file replaces all rows previously loaded from it, unless
    it is unchanged, or is a population file with an invalid line, in which case it is rejected.
    Other files are not reparsed or rewritten. Invalid lines are written to ``<table>_resent_rejects``.
    """
    warehouse = Warehouse(spark, output_dir)
    resent_lines = read_table(spark, data_dir, "resent_csv")

    def update_landing_table(delivery: DeliverySpec, loader: Callable) -> DataFrame:
        if not warehouse.has(delivery.landing_table):
            loader(spark, data_dir, warehouse.root)
        return _apply_resent_files(warehouse, resent_lines, delivery)

    loaders = (load_enrolments_csv, load_geography_csv, load_population_csv)
    logs = run_concurrently(
        spark,
        *(partial(update_landing_table, *pair) for pair in zip(DELIVERIES, loaders)),
    )
    logs_by_delivery = {delivery.source: log for delivery, log in zip(DELIVERIES, logs)}
    return warehouse.publish(RESENT_LOG, union_labelled("delivery", logs_by_delivery))


def enrich_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich population revisions with their region and export them in the population delivery format."""
    revisions = read_table(spark, data_dir, "population_revisions").drop("published_at")
    enriched = geography.with_regions(
        revisions, read_table(spark, data_dir, "geography")
    )
    export_df = enriched.select(*POPULATION_WIDE)
    Warehouse(spark, output_dir).export(
        "enriched_population_csv", export_df, exports.RELOADABLE
    )
    return enriched


def merge_population_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest population releases into the stored wide table, initialised from the raw table."""
    warehouse = Warehouse(spark, output_dir)
    table_exists = warehouse.has(MERGED_POPULATION)
    current = (
        warehouse.read(MERGED_POPULATION)
        if table_exists
        else read_table(spark, data_dir, "population_wide")
    )
    revisions, lookup = (
        read_table(spark, data_dir, name)
        for name in ("population_revisions", "geography")
    )
    return warehouse.publish(
        MERGED_POPULATION, geography.merge_revisions(current, revisions, lookup)
    )


def _load_delivery(
    warehouse: Warehouse,
    data_dir: str,
    delivery: DeliverySpec,
    build_metrics: Callable[[DataFrame], list[DataFrame]],
) -> DataFrame:
    """Atomically replace the landing table and its ``_files``, ``_rejects`` and ``_report`` tables."""
    table = delivery.landing_table
    lines = resends.with_line_hash(
        read_table(warehouse.spark, data_dir, delivery.source)
    )
    with warehouse.together() as txn:
        if delivery.all_or_nothing:
            landing_df, rejects = _load_valid_files(txn, lines, delivery)
            reject_metric = _build_report_metric("aborted_file", rejects, "file_name")
        else:
            landing_df, rejects = _load_valid_lines(txn, lines, delivery)
            reject_metric = _build_report_metric("skipped_line", rejects)
        landing_df = landing_df.select(*delivery.columns)
        txn.publish(
            f"{table}_report",
            union_all(
                [
                    _build_report_metric("loaded_row", landing_df),
                    reject_metric,
                    *build_metrics(landing_df),
                ]
            ),
        )
    _warn_on_rejects(rejects, delivery, f"{table}_rejects")
    return landing_df


def _load_valid_lines(
    txn: Warehouse, lines: DataFrame, delivery: DeliverySpec
) -> tuple[DataFrame, DataFrame]:
    """Load valid lines in a single scan of the delivery, and return the loaded rows and the rejects."""
    validated_df = deliveries.validate_lines(lines, delivery)
    columns = [*delivery.columns, "file_name"]
    landing_df, excluded_df = txn.publish_where(
        delivery.landing_table, validated_df, F.col("is_good"), columns
    )
    rejected_lines = excluded_df.filter("NOT is_good").select("file_name", "reject.*")
    return landing_df, _publish_files_and_rejects(
        txn, landing_df.union(excluded_df), rejected_lines, delivery
    )


def _load_valid_files(
    txn: Warehouse, lines: DataFrame, delivery: DeliverySpec
) -> tuple[DataFrame, DataFrame]:
    """Validate every line before loading the fully valid files, and return the loaded rows and the rejects."""
    rejects = _publish_files_and_rejects(
        txn, lines, deliveries.get_rejected_lines(lines, delivery), delivery
    )
    accepted_df = deliveries.get_accepted_rows(
        lines, delivery, rejects.select("file_name").distinct()
    )
    return txn.publish(delivery.landing_table, accepted_df), rejects


def _publish_files_and_rejects(
    txn: Warehouse, lines: DataFrame, rejected_lines: DataFrame, delivery: DeliverySpec
) -> DataFrame:
    _, rejects = run_concurrently(
        txn.spark,
        partial(
            txn.publish,
            f"{delivery.landing_table}_files",
            resends.compute_file_fingerprints(lines),
        ),
        partial(txn.publish, f"{delivery.landing_table}_rejects", rejected_lines),
    )
    return rejects


def _apply_resent_files(
    warehouse: Warehouse, resent_lines: DataFrame, delivery: DeliverySpec
) -> DataFrame:
    """Atomically update one landing table and its ``_files`` table, and return the outcome for each file."""
    table = delivery.landing_table
    lines = resent_lines.filter(F.col("delivery") == delivery.source).drop("delivery")
    landing_df, loaded_files = map(
        warehouse.read_version, warehouse.locations(table, f"{table}_files")
    )
    with warehouse.together() as txn:
        rejects = txn.publish(
            f"{table}_resent_rejects", deliveries.get_rejected_lines(lines, delivery)
        )
        blocking_rejects = rejects.filter(F.lit(delivery.all_or_nothing))
        resent_files = resends.compute_file_fingerprints(resends.with_line_hash(lines))
        actions = checkpoint(
            resends.determine_file_actions(loaded_files, resent_files, blocking_rejects)
        )
        files_to_load = actions.filter(resends.IS_ADDED_OR_REPLACED).select("file_name")
        new_rows = checkpoint(
            deliveries.get_accepted_rows(
                lookup_join(lines, files_to_load, ["file_name"], "left_semi"), delivery
            )
        )
        if not files_to_load.isEmpty():
            txn.patch(table, files_to_load, new_rows)
            txn.publish(f"{table}_files", actions.drop("action").dropna())
    _warn_on_rejects(rejects, delivery, f"{table}_resent_rejects")
    return resends.count_changes(actions, landing_df, new_rows)


def _warn_on_rejects(
    rejects: DataFrame, delivery: DeliverySpec, rejects_table: str
) -> None:
    if not rejects.isEmpty():
        unit = "files" if delivery.all_or_nothing else "lines"
        logger.warning(
            "Some %s of %s were not loaded; see %s.",
            unit,
            delivery.source,
            rejects_table,
        )


def _build_report_metric(
    name: str, df: DataFrame, group_col: str | None = None
) -> DataFrame:
    """Build a load report metric: the row count of ``df``, optionally grouped by ``group_col``."""
    counts = count_rows(df, [group_col] if group_col else [])
    return counts.selectExpr(
        f"{literal(name)} AS finding",
        f"string({group_col or 'NULL'}) AS subject",
        "nb_rows",
    )
