"""Streaming jobs. Each processes all available enrolment files, stops, and returns its output table.

Rerun a job with the same ``output_dir`` to process only new files. To run one continuously,
start it from ``cohortlens.streaming.enrolments`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.inputs import read_population
from cohortlens.session import checkpoint
from cohortlens.sources.tables import stream_table
from cohortlens.sources.warehouse import Warehouse
from cohortlens.streaming import enrolments

MAX_BATCH_BYTES = 256 * 1024**3


def stream_stage_enrolments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Clean, filter and deduplicate incoming enrolments, and append the new rows to a staging table."""
    stream_df = stream_table(spark, data_dir, "enrolments", max_batch_bytes)
    return enrolments.build_staged_enrolments_stream(
        stream_df, Warehouse(spark, output_dir)
    ).catch_up()


def stream_gender_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update the gender summary from incoming enrolments, using a static population snapshot."""
    stream_df = stream_table(spark, data_dir, "enrolments", max_batch_bytes)
    population = checkpoint(read_population(spark, data_dir))
    return enrolments.gender_summary(
        stream_df, population, Warehouse(spark, output_dir)
    ).catch_up()


def stream_intake_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain daily counts of incoming enrolments: total, rejected, undeclared and late."""
    stream_df = stream_table(spark, data_dir, "enrolments", max_batch_bytes)
    return enrolments.build_intake_monitor(
        stream_df, Warehouse(spark, output_dir)
    ).catch_up()
