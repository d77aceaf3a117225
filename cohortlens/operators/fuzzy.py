"""Fuzzy-match labels to the nearest known label by edit distance, without a cross join.

Each known label is split into ``max_distance + 1`` segments. Within that many edits, at least one segment
stays intact and near its original position, so labels are compared only if an equi-join finds such a
segment. This has no false negatives (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011).

Segments of short labels are not selective enough. Short labels are instead indexed by their edit
patterns, with a wildcard for each inserted or substituted character. Only the best known label
is kept per pattern, so each lookup matches at most one row.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal_columns
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import expand_rows
from cohortlens.session import checkpoint_all

SHORT_LABEL_LENGTH = 7

# Patterns prefix each character with "=" and use "??" as the wildcard, so label text cannot collide with a wildcard.
_REPLACE = "IF(at < length(pattern), overlay(pattern, '??', at + 1, 2), pattern)"
_INSERT = "overlay(pattern, '??', at + 1, 0)"
_DELETE = "overlay(pattern, '', at + 1, 2)"


def find_nearest_labels(
    labels: DataFrame, known_labels: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return the best ``suggestion`` and its ``distance`` for each label within ``max_distance`` edits of a known one.

    Both inputs must hold distinct labels in ``column``. Matching is case-insensitive, and ties are
    broken by the code point order of the known labels.
    """
    return _select_best_match(
        generate_candidate_pairs(labels, known_labels, column, max_distance).filter(
            "distance >= 0"
        ),
        column,
    )


def generate_candidate_pairs(
    labels: DataFrame, known_labels: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return candidate (label, suggestion) pairs with their edit distance, or -1 if it exceeds ``max_distance``."""
    length = F.length(F.lower(column))
    max_short_length = max(SHORT_LABEL_LENGTH, max_distance)
    is_short = length <= max_short_length
    short_df, long_df = (
        known_labels.filter(condition).select(column).toDF("suggestion")
        for condition in (is_short, ~is_short)
    )
    candidate_length = F.explode(
        F.sequence(length - max_distance, length + max_distance)
    ).alias("_length")
    pattern_index, segment_index, lengths = checkpoint_all(
        _select_best_match(
            _generate_edit_patterns(
                short_df, "suggestion", max_distance, [_REPLACE, _INSERT, _DELETE]
            ),
            "_pattern",
        ),
        _generate_segment_keys(
            long_df,
            "suggestion",
            max_distance,
            ((0, segment, 0) for segment in range(max_distance + 1)),
        ),
        known_labels.filter(~is_short).select(candidate_length).distinct(),
    )
    probe_patterns = _generate_edit_patterns(
        labels.filter(length <= max_short_length + max_distance),
        column,
        max_distance,
        [_REPLACE],
    ).drop("distance")
    length_filtered = lookup_join(
        labels.withColumn("_length", length), lengths, ["_length"], "left_semi"
    )
    segment_matches = lookup_join(
        _generate_segment_keys(
            length_filtered, column, max_distance, _get_segment_placements(max_distance)
        ),
        segment_index,
        ["_piece_key"],
        "inner",
    )
    distance = F.levenshtein(
        F.lower(column), F.lower("suggestion"), max_distance
    ).alias("distance")
    pattern_matches = lookup_join(
        probe_patterns, pattern_index, ["_pattern"], "inner"
    ).drop("_pattern")
    return segment_matches.select(column, "suggestion", distance).unionByName(
        pattern_matches
    )


def _select_best_match(pairs: DataFrame, key: str) -> DataFrame:
    best = pairs.groupBy(key).agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    return best.select(key, "best.suggestion", "best.distance")


def _generate_edit_patterns(
    df: DataFrame, column: str, max_distance: int, edits: Iterable[str]
) -> DataFrame:
    """Return one row per label and ``_pattern`` reachable in ``max_distance`` edits, with the minimum edit count."""
    variants = f"flatten(transform(sequence(0, length(pattern), 2), at -> array({', '.join(edits)})))"
    next_level = f"array_except(flatten(transform(element_at(found, -1), pattern -> {variants})), flatten(found))"
    initial = f"CAST(array(array(regexp_replace(lower({column}), '(?s)(.)', '=$1'))) AS array<array<string>>)"
    by_distance = f"aggregate(array_repeat(0, {max_distance}), {initial}, (found, step) -> array_append(found, {next_level}))"
    levels = df.selectExpr(
        column, f"posexplode_outer({by_distance}) AS (distance, patterns)"
    )
    return levels.selectExpr(column, "distance", "explode(patterns) AS _pattern")


def _get_segment_placements(max_distance: int) -> list[tuple[int, int, int]]:
    """Return each (length difference from the known label, segment index, shift) where an intact segment can occur.

    At least one intact segment has no more edits before it than segments before it, and likewise
    after it. This bounds its shift from both ends.
    """
    offsets = range(-max_distance, max_distance + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]


def _generate_segment_keys(
    df: DataFrame,
    column: str,
    max_distance: int,
    placements: Iterable[tuple[int, int, int]],
) -> DataFrame:
    """Return a join key per label and placement: a hash of the known label's length, segment index and segment text."""
    lowercased = df.selectExpr(
        column, f"lower({column}) AS _lowered", f"length(lower({column})) AS _length"
    )
    projections = (
        {"_size": f"_length - ({length_diff})"}
        | literal_columns(_piece=segment, _shift=shift)
        for length_diff, segment, shift in placements
    )
    start, end = (
        f"CAST({segment} * _size DIV {max_distance + 1} AS INT)"
        for segment in ("_piece", "(_piece + 1)")
    )
    segment_text = f"substring(_lowered, {start} + _shift + 1, {end} - {start})"
    return (
        expand_rows(lowercased, lowercased.columns, projections)
        .filter(f"_size >= 0 AND {start} + _shift >= 0 AND {end} + _shift <= _length")
        .selectExpr(column, f"xxhash64(_size, _piece, {segment_text}) AS _piece_key")
    )
