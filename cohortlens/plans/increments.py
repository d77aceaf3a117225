"""Transformations for an incremental refresh. A batch is the enrolments recorded in one UTC calendar year."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import in_utc_year, utc_year
from cohortlens.operators.diff import fingerprint
from cohortlens.operators.joins import sort_merge_join, lookup_join
from cohortlens.operators.reshape import union_all
from cohortlens.operators.shares import sum_by
from cohortlens.plans import staging
from cohortlens.plans.staging import STAGED_COLUMNS
from cohortlens.schemas import ENROLMENTS

# Per-batch metrics. Each is additive across any split of the batch, such as by file.
BATCH_MEASURES = ("rows_read", "rows_rejected", "fingerprint")


def batch_sizes(enrolments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the raw row count, rejected row count and content fingerprint of each ``batch_year``."""
    cleaned = staging.clean_enrolments(
        enrolments.withColumn("raw", F.struct(*ENROLMENTS))
    )
    return cleaned.groupBy(*by, _batch_year()).agg(
        F.count("*").alias("rows_read"),
        F.count_if(staging.is_rejected()).alias("rows_rejected"),
        fingerprint(*(f"raw.{name}" for name in ENROLMENTS)).alias("fingerprint"),
    )


def get_first_seen_rows(enrolments: DataFrame, batch_years: Sequence[int]) -> DataFrame:
    """Return the deduplicated staged rows of the given batches, each with its earliest ``batch_year``."""
    batch_filter = reduce(
        or_, (in_utc_year(F.col("recorded_at"), year) for year in batch_years)
    )
    accepted = staging.get_accepted_enrolments(enrolments.filter(batch_filter))
    return accepted.groupBy(*STAGED_COLUMNS).agg(
        F.min(_batch_year()).alias("batch_year")
    )


def filter_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that are not in ``existing``. Pass a checkpointed ``incoming``.

    The existing rows are first semi-joined to the incoming ones, so a small batch does not shuffle the full table.
    """
    matched = lookup_join(
        existing, incoming.select(*STAGED_COLUMNS), STAGED_COLUMNS, "left_semi"
    )
    return sort_merge_join(incoming, matched, STAGED_COLUMNS, "left_anti")


def upsert_cohort_profile(profile: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert new staged rows into the cohort mart. ``nb_added`` is null for unchanged cells."""
    key_columns = [column for column in profile.columns if column != "nb_etudiants"]
    additions = new_rows.selectExpr(
        *key_columns, "1L AS nb_etudiants", "1L AS nb_added"
    )
    return sum_by(
        union_all([profile, additions]), key_columns, "nb_etudiants", "nb_added"
    )


def _batch_year() -> Column:
    return utc_year(F.col("recorded_at")).alias("batch_year")
