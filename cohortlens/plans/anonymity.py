"""K-anonymise student records: drop ids and release only profiles shared by several students."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import population_band
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import union_all
from cohortlens.plans.headcounts import (
    count_students,
    count_distinct_students_by,
    with_year_column,
)
from cohortlens.plans.marts import CELL_KEYS
from cohortlens.session import checkpoint

_RECORDS_PER_CHUNK = 100_000


class AnonymisedRelease(NamedTuple):
    """The released groups (level, profile, nb_records and nb_etudiants) and a single-row nb_withheld count."""

    groups: DataFrame
    withheld: DataFrame


def anonymise_profiles(
    accepted_df: DataFrame, min_group_size: int
) -> AnonymisedRelease:
    """Generalise accepted enrolment profiles until at least ``min_group_size`` students share each; suppress the rest.

    Level 0 is the staged profile, level 1 uses the wider population age band, and level 2 also
    nulls the region. Each level groups only the records that earlier levels could not release.
    """
    is_rare = F.col("nb_etudiants") < min_group_size
    exact_counts_df = count_distinct_students_by(
        count_students(accepted_df), "age_group", "gender"
    )
    level_dfs = [
        checkpoint(
            exact_counts_df.selectExpr(
                *CELL_KEYS, "nb_etudiants AS nb_records", "nb_etudiants"
            )
        )
    ]
    records_df = with_year_column(accepted_df).select(
        *CELL_KEYS, "user_id", F.struct("region", "age_group").alias("origin")
    )
    for generalisation in (
        {"age_group": population_band(F.col("age_group"))},
        {"region": F.lit(None).cast("string")},
    ):
        rare_df = lookup_join(
            records_df,
            level_dfs[-1].filter(is_rare).select(*CELL_KEYS),
            CELL_KEYS,
            "left_semi",
        )
        records_df = checkpoint(rare_df.distinct().withColumns(generalisation))
        count_exprs = F.count("*").alias("nb_records"), F.count_distinct(
            "user_id"
        ).alias("nb_etudiants")
        level_dfs.append(checkpoint(records_df.groupBy(*CELL_KEYS).agg(*count_exprs)))
    groups_df = union_all(
        df.filter(~is_rare).select(F.lit(level).alias("level"), "*")
        for level, df in enumerate(level_dfs)
    )
    return AnonymisedRelease(
        groups_df,
        level_dfs[-1]
        .filter(is_rare)
        .selectExpr("zeroifnull(sum(nb_records)) AS nb_withheld"),
    )


def expand_released_records(groups_df: DataFrame) -> DataFrame:
    """Generate one level and profile row per record. Rows are built from counts, so their order cannot identify a student."""
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.col("nb_records") - 1, F.lit(_RECORDS_PER_CHUNK))
    )
    # Set the partition count explicitly, or Spark would coalesce these few rows into a single task.
    num_partitions = int(
        groups_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks_df = groups_df.withColumn("first", chunk_offsets).repartition(
        num_partitions, *CELL_KEYS, "first"
    )
    chunk_size = F.least(
        F.col("nb_records") - F.col("first"), F.lit(_RECORDS_PER_CHUNK)
    )
    return chunks_df.select(
        "level", *CELL_KEYS, F.explode(F.sequence(F.lit(1), chunk_size))
    ).select("level", *CELL_KEYS)
