"""End-to-end pipelines that build and validate every model before publishing and exporting.

A run can safely be interrupted and restarted at any point. Tables are written as drafts and the
written data is validated. Once every check passes, all seven models are published atomically.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import map_lookup
from cohortlens.jobs import loading
from cohortlens.jobs.inputs import Source
from cohortlens.operators.checks import DataQualityError, raise_on_failed_checks
from cohortlens.operators.ranking import sort_by
from cohortlens.operators.reshape import create_literal_df
from cohortlens.plans import marts, staging
from cohortlens.plans.checks import check_models
from cohortlens.plans.headcounts import count_students, build_student_bitmasks
from cohortlens.schemas import RAW_TABLES
from cohortlens.session import (
    checkpoint,
    checkpoint_all,
    run_concurrently,
    temporary_settings,
)
from cohortlens.sources import deliveries, exports, sizing, storage
from cohortlens.sources.tables import table_path
from cohortlens.sources.warehouse import Warehouse

CHECK_RESULTS = "check_results"
UNIFIED_EXPORT = "unified_mart_csv"
EXPORT_SUMMARY = "export_summary"
STAGING_VIEWS = "staging_views"

_LAYERS = {
    "staging": ("stage_enrolments", "stage_population"),
    "intermediate": ("reconcile_cohort",),
    "marts": (
        "cohort_profile",
        "population_by_region_age",
        "gender_summary",
        "unified_mart",
    ),
}
_TABLES = _LAYERS["intermediate"] + _LAYERS["marts"]
_RAW_TABLE_NAMES = ("enrolments", "population_wide")
_RAW_PATHS_FILE = "sources.json"

Models = Mapping[str, DataFrame]


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and validate all seven models, and return row and check counts for each.

    The two staging models are views over the raw tables and the rest are materialised tables. Use
    ``open_models`` to load them in any session. If a check fails, ``DataQualityError`` is raised and
    the models from the last successful run remain current.
    """
    results_df = _build_and_publish(
        Warehouse(spark, output_dir), _resolve_raw_paths(data_dir)
    )
    layer = map_lookup(
        F.col("model"),
        {model: layer for layer, models in _LAYERS.items() for model in models},
    )
    materialisation = F.when(layer == "staging", "view").otherwise("table")
    return results_df.groupBy(
        "model", layer.alias("layer"), materialisation.alias("stored_as")
    ).agg(
        F.expr("max(rows_checked) AS row_count"),
        F.expr("int(count(*)) AS checks_run"),
        F.expr("int(count_if(NOT passed)) AS checks_failed"),
    )


def run_declared_checks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run every declared check and store the results without publishing any model. Raise if a check fails.

    If ``source`` is a warehouse, its published models are validated.
    """
    with _load_models(spark, source) as models:
        return _enforce_checks(Warehouse(spark, output_dir), check_models(models))


def export_unified_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the unified mart as sorted CSV if every declared check passes, and read it back."""
    warehouse = Warehouse(spark, output_dir)
    with _load_models(spark, source) as models:
        mart_df = checkpoint(models["unified_mart"])
        _enforce_checks(warehouse, check_models({**models, "unified_mart": mart_df}))
    return _export_unified_mart(warehouse, mart_df)


def export_from_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Validate previously published models, export the unified mart, and return a summary of each model.

    Nothing is rebuilt. The summary is also published as ``export_summary``. If a check fails, the summary
    identifies the failing model, ``DataQualityError`` is raised, and the previous export remains current.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with _load_models(spark, warehouse) as models:
        results_with_totals_df = _collect_check_results(
            check_models(models, students="nb_etudiants")
        )
    results_df = results_with_totals_df.drop("students")
    warehouse.publish(CHECK_RESULTS, results_df.coalesce(1))
    all_passed = results_df.filter("NOT passed").isEmpty()
    exported_row_count = (
        _export_unified_mart(warehouse, models["unified_mart"]).count()
        if all_passed
        else None
    )
    summary_df = (
        results_with_totals_df.coalesce(1)
        .groupBy("model")
        .agg(
            F.expr("max(rows_checked) AS row_count"),
            F.expr("int(count_if(NOT passed)) AS checks_failed"),
            F.expr("max(students) AS summed_students"),
            F.when(
                F.col("model") == "unified_mart",
                F.lit(exported_row_count).cast("bigint"),
            ).alias("exported_rows"),
        )
    )
    published_df = warehouse.publish(EXPORT_SUMMARY, summary_df)
    raise_on_failed_checks(results_df)
    return published_df


def refresh_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the source CSV files, build and validate the models, and export the unified mart."""
    warehouse = Warehouse(spark, output_dir)
    loaders = (loading.load_enrolments_csv, loading.load_population_csv)
    run_concurrently(
        spark, *(partial(loader, spark, data_dir, warehouse.root) for loader in loaders)
    )
    landing_paths = warehouse.locations(
        deliveries.ENROLMENTS.landing_table, deliveries.POPULATION.landing_table
    )
    _build_and_publish(warehouse, dict(zip(_RAW_TABLE_NAMES, landing_paths)))
    return _export_unified_mart(warehouse, warehouse.read("unified_mart"))


def open_models(warehouse: Warehouse) -> Models:
    """Return the seven published models by name. Staging views read from the raw paths recorded at build time."""
    views_path, *table_paths = warehouse.locations(STAGING_VIEWS, *_TABLES)
    raw_paths = _read_stored_raw_paths(warehouse.spark, views_path)
    return {
        **_build_staging_views(*_read_raw(warehouse.spark, raw_paths)),
        **dict(zip(_TABLES, map(warehouse.read_version, table_paths))),
    }


def _resolve_raw_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in _RAW_TABLE_NAMES}


def _read_stored_raw_paths(spark: SparkSession, views: str) -> dict[str, str]:
    return storage.read_json(spark, f"{views}/{_RAW_PATHS_FILE}")


def _read_raw(spark: SparkSession, paths: Mapping[str, str]) -> list[DataFrame]:
    return [
        sizing.read_in_small_partitions(spark, paths[name], RAW_TABLES[name])
        for name in _RAW_TABLE_NAMES
    ]


def _build_staging_views(enrolments: DataFrame, population_wide: DataFrame) -> Models:
    return {
        "stage_enrolments": staging.stage_enrolments(enrolments),
        "stage_population": staging.stage_population(population_wide),
    }


def _build_and_publish(warehouse: Warehouse, raw_paths: Mapping[str, str]) -> DataFrame:
    """Build, validate and publish the models, and return the stored check results."""
    spark = warehouse.spark
    enrolments_df, population_wide_df = _read_raw(spark, raw_paths)
    with _task_sizing_context(spark, raw_paths), _staging_context(
        enrolments_df, population_wide_df
    ) as views, warehouse.together() as transaction:
        staging_results_df = checkpoint(check_models(views))
        try:
            raise_on_failed_checks(staging_results_df)
        except DataQualityError:
            warehouse.publish(CHECK_RESULTS, staging_results_df)
            raise
        with transaction.draft(STAGING_VIEWS) as draft_dir:
            qualified_paths = {
                name: storage.qualify_path(spark, path)
                for name, path in raw_paths.items()
            }
            storage.write_json(spark, f"{draft_dir}/{_RAW_PATHS_FILE}", qualified_paths)

        tables = _build_tables(
            views["stage_enrolments"], population_wide_df, enrolments_df
        )
        written_dfs = run_concurrently(
            spark,
            *(partial(transaction.publish, name, df) for name, df in tables.items()),
        )
        results_df = _enforce_checks(
            warehouse,
            staging_results_df.unionByName(
                check_models(dict(zip(tables, written_dfs)))
            ),
        )
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return results_df


@contextmanager
def _load_models(spark: SparkSession, source: Source) -> Iterator[Models]:
    """Yield the published models if ``source`` is a warehouse; otherwise build them from the raw tables."""
    if isinstance(source, Warehouse):
        with _task_sizing_context(
            source.spark,
            _read_stored_raw_paths(source.spark, source.location(STAGING_VIEWS)),
        ):
            # AQE coalesces partitions by byte size, but the uniqueness check's memory use grows with row count.
            with temporary_settings(
                source.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
            ):
                yield open_models(source)
    else:
        raw_paths = _resolve_raw_paths(source)
        enrolments_df, population_wide_df = _read_raw(spark, raw_paths)
        with _task_sizing_context(spark, raw_paths), _staging_context(
            enrolments_df, population_wide_df
        ) as views:
            yield {
                **views,
                **_build_tables(
                    views["stage_enrolments"], population_wide_df, enrolments_df
                ),
            }


def _task_sizing_context(
    spark: SparkSession, raw_paths: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Use small shuffle tasks, because a task that deduplicates and validates rows holds three copies of each."""
    return sizing.small_shuffle_tasks(spark, raw_paths["enrolments"])


@contextmanager
def _staging_context(
    enrolments: DataFrame, population_wide: DataFrame
) -> Iterator[Models]:
    """Yield the staging models, caching the per-student aggregation shared by the enrolments view and headcounts."""
    views = _build_staging_views(enrolments, population_wide)
    student_bitmasks_df = build_student_bitmasks(
        staging.get_accepted_enrolments(enrolments)
    ).persist()
    try:
        # Materialise the cache so Spark knows its partitioning and the uniqueness check avoids a shuffle.
        student_bitmasks_df.count()
        yield views
    finally:
        student_bitmasks_df.unpersist()


def _build_tables(
    staged_df: DataFrame,
    population_wide: DataFrame,
    enrolments: DataFrame | None = None,
) -> Models:
    """Build the five tables. Pass the raw ``enrolments`` of an active ``_staging_context`` to reuse its cache."""
    headcount_input_df = (
        staged_df if enrolments is None else staging.get_accepted_enrolments(enrolments)
    )
    headcounts_df, population_df = checkpoint_all(
        count_students(headcount_input_df),
        marts.population_by_region_age(population_wide),
    )
    return {
        "reconcile_cohort": marts.reconcile_cohort(
            staged_df, headcounts_df, population_df
        ),
        "cohort_profile": marts.cohort_profile(headcounts_df),
        "population_by_region_age": population_df,
        "gender_summary": marts.gender_summary(headcounts_df, population_df),
        "unified_mart": marts.unified_mart(headcounts_df, population_df),
    }


def _collect_check_results(results_df: DataFrame) -> DataFrame:
    """Evaluate the checks eagerly. Collecting to the driver is safe because each check produces only one row."""
    return create_literal_df(
        results_df.sparkSession, dict(results_df.dtypes), results_df.collect()
    )


def _enforce_checks(warehouse: Warehouse, results_df: DataFrame) -> DataFrame:
    published_df = warehouse.publish(CHECK_RESULTS, results_df)
    raise_on_failed_checks(published_df)
    return published_df


def _export_unified_mart(warehouse: Warehouse, mart_df: DataFrame) -> DataFrame:
    export_dir = warehouse.export(UNIFIED_EXPORT, sort_by(mart_df, *marts.EXPORT_ORDER))
    return sort_by(
        exports.read_csv(warehouse.spark, export_dir, mart_df.schema),
        *marts.EXPORT_ORDER,
    )
