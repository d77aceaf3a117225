"""Streaming tables built from raw enrolments, using the same cleaning logic as the batch models.

No watermarks are used. Duplicates can arrive years after the original and late rows must still be
counted, so evicting any state would change the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.functions.literals import literal
from cohortlens.operators.shares import sum_by
from cohortlens.plans import marts, staging
from cohortlens.plans.headcounts import YEAR_REGION_KEYS, with_year_column
from cohortlens.sources.warehouse import Warehouse
from cohortlens.streaming.tables import (
    StreamingSummaryTable,
    StreamingAppendTable,
    deduplicate_stream,
)
from cohortlens.vocabulary import UNDECLARED

# Daily metrics of the intake monitor. A row is late if it was recorded after the year its course started.
_DAILY_COUNT_CONDITIONS = {
    "nb_rows": "true",
    "nb_rejected": "rejected",
    "nb_unknown_gender": f"NOT rejected AND gender = {literal(UNDECLARED)}",
    "nb_late": "NOT rejected AND year_path_started < year(recorded_day)",
}


def build_staged_enrolments_stream(
    raw_stream: DataFrame, warehouse: Warehouse
) -> StreamingAppendTable:
    """Build an append-only table of deduplicated staged enrolments."""
    deduplicated_df = deduplicate_stream(
        staging.get_accepted_enrolments(raw_stream), staging.STAGED_COLUMNS
    )
    return StreamingAppendTable(deduplicated_df, warehouse, "streamed_enrolments")


def gender_summary(
    raw_stream: DataFrame, population_df: DataFrame, warehouse: Warehouse
) -> StreamingAppendTable:
    """Build the gender summary. ``population_df`` is read for every batch, so it should be stored or checkpointed."""
    declared_df = with_year_column(
        staging.filter_declared_genders(staging.get_accepted_enrolments(raw_stream))
    )
    new_students_df = deduplicate_stream(
        declared_df, ["user_id", *YEAR_REGION_KEYS, "gender"]
    )

    def update_summary(batch_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
        counts_df = batch_df.selectExpr(
            *YEAR_REGION_KEYS, "gender", "1L AS nb_etudiants"
        )
        if previous_df is not None:
            counts_df = counts_df.unionByName(
                previous_df.filter("nb_etudiants > 0").select(*counts_df.columns)
            )
        return marts.compare_within_regions(counts_df, population_df, marts.GENDER_GRID)

    return StreamingSummaryTable(
        new_students_df, warehouse, "streamed_gender_summary", update_summary
    )


def build_intake_monitor(
    raw_stream: DataFrame, warehouse: Warehouse
) -> StreamingAppendTable:
    """Build a table of volume and data quality metrics per recorded day. The stored table is its only state."""
    cleaned_df = staging.clean_enrolments(raw_stream).withColumns(
        {
            "recorded_day": utc_date(F.col("recorded_at")),
            "rejected": staging.is_rejected(),
        }
    )
    flags_df = cleaned_df.selectExpr(
        "recorded_day",
        *(
            f"bigint({condition}) AS {name}"
            for name, condition in _DAILY_COUNT_CONDITIONS.items()
        ),
    )

    def update_daily_counts(
        batch_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        return sum_by(
            batch_df if previous_df is None else batch_df.unionByName(previous_df),
            ["recorded_day"],
            *_DAILY_COUNT_CONDITIONS,
        )

    return StreamingSummaryTable(
        flags_df, warehouse, "intake_monitor", update_daily_counts
    )
