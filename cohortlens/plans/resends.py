"""Determine the action for each resent CSV file and count the resulting row changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.diff import fingerprint
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import union_all
from cohortlens.operators.shares import sum_by

# Matches the actions that load the new version of a file.
IS_ADDED_OR_REPLACED = "action IN ('added', 'replaced')"


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Add a hash of each line's number and text, so ``compute_file_fingerprints`` needs neither column."""
    return lines.withColumn("line_hash", F.xxhash64("line_no", "line_text"))


def compute_file_fingerprints(hashed_lines: DataFrame) -> DataFrame:
    """Compute a fingerprint per ``file_name`` from its line hashes, used to detect an unchanged resend."""
    return hashed_lines.groupBy("file_name").agg(
        fingerprint("line_hash").alias("fingerprint")
    )


def determine_file_actions(
    landed_files: DataFrame, resent_files: DataFrame, refused_files: DataFrame
) -> DataFrame:
    """Return each file's action and the fingerprint of the version that is landed after that action, if any."""
    sources = [
        landed_files.selectExpr("file_name", "fingerprint AS old"),
        resent_files.selectExpr("file_name", "fingerprint AS new"),
        refused_files.selectExpr("file_name", "true AS refused"),
    ]
    files = (
        union_all(sources)
        .groupBy("file_name")
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "refused")))
    )
    action_expr = """CASE WHEN new IS NULL THEN 'kept' WHEN new = old THEN 'unchanged' WHEN refused THEN 'refused'
        WHEN old IS NULL THEN 'added' ELSE 'replaced' END AS action"""
    return files.selectExpr("*", action_expr).selectExpr(
        "file_name", "action", f"IF({IS_ADDED_OR_REPLACED}, new, old) AS fingerprint"
    )


def count_changes(
    actions: DataFrame, landed_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return each file's action with its before, added, removed and after row counts, including duplicates.

    Only the ``landed_rows`` of replaced files are shuffled. Pass checkpointed ``actions``.
    """
    old_rows = lookup_join(
        landed_rows,
        actions.filter(IS_ADDED_OR_REPLACED).select("file_name"),
        ["file_name"],
        "left_semi",
    )
    row_deltas = new_rows.withColumn("change", F.lit(1)).unionByName(
        old_rows.withColumn("change", F.lit(-1))
    )
    net_changes = sum_by(row_deltas, landed_rows.columns, "change").selectExpr(
        "file_name",
        "greatest(change, 0) AS rows_added",
        "greatest(-change, 0) AS rows_removed",
    )
    combined = union_all(
        [actions, net_changes, landed_rows.selectExpr("file_name", "1L AS rows_before")]
    )
    count_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("rows_before", "rows_added", "rows_removed")
    )
    totals = combined.groupBy("file_name").agg(
        F.max("action").alias("action"), *count_exprs
    )
    return totals.withColumn(
        "rows_after", F.expr("rows_before + rows_added - rows_removed")
    )
