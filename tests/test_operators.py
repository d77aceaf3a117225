"""Test the generic DataFrame operators against brute-force reference results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import distinct
from cohortlens.operators.diff import diff_versions
from cohortlens.operators.fuzzy import generate_candidate_pairs, find_nearest_labels
from cohortlens.operators.grid import Grid
from cohortlens.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    estimate_size_in_memory,
    split_by_bitmap,
)
from cohortlens.operators.ranking import (
    CategoricalSortKey,
    get_latest_per_key,
    rank_by_count,
    sort_by,
    get_top_n_per_group,
)
from cohortlens.operators.shares import sum_with_group_totals
from tests.support import assert_same_rows, get_physical_plan, settings, table

PARITY = {1: "odd", 2: "even", 3: "odd"}
GRID = Grid(
    {"size": (1, 2, 3), "colour": ("red", "blue")}, rollups={"parity": ("size", PARITY)}
)


@pytest.mark.parametrize(
    "grain", [(), ("size",), ("parity", "colour"), ("size", "colour")]
)
def test_distinct_counts_at_any_grain(spark, grain):
    rng = random.Random(1)
    column_values = (range(40), ["a", "b", None], [1, 2, 3, 4, None], ["red", "blue"])
    rows = [tuple(map(rng.choice, column_values)) for _ in range(400)]
    members_by_group = defaultdict(set)
    for member, shop, size, colour in rows:
        if size in (1, 2, 3):
            labels = {
                "size": size,
                "colour": colour,
                "parity": "odd" if size % 2 else "even",
            }
            members_by_group[shop, *map(labels.get, grain)].add(member)

    visits_df = table(spark, "member int, shop string, size int, colour string", rows)
    bitmask_counts_df = distinct.count_members_by_bitmask(
        distinct.build_cell_bitmasks(visits_df, ["member", "shop"], GRID), ["shop"]
    )

    counts_df = distinct.count_distinct_by_grains(
        bitmask_counts_df, ["shop"], GRID, [grain], "visitors"
    )
    assert_same_rows(
        counts_df,
        [(*group, len(members)) for group, members in members_by_group.items()],
    )


def test_rejects_grid_too_large_for_bitmask(spark):
    with pytest.raises(ValueError, match="at most 63"):
        distinct.build_cell_bitmasks(spark.range(1), [], Grid({"id": range(64)}))


def test_group_totals_keep_null_groups_and_distinguish_null_from_zero(spark):
    rows = [
        (None, "red", 1, None),
        (None, "red", 2, 0),
        (None, "blue", 4, None),
        (None, "green", 9, 9),
    ]
    rows.append(("a", "red", None, 5))
    sales_df = table(
        spark, "shop string, colour string, sold bigint, stock bigint", rows
    )
    result_df = sum_with_group_totals(
        sales_df, ["shop"], Grid({"colour": ("red", "blue")}), ["sold", "stock"]
    )
    assert_same_rows(
        result_df.select(
            "shop", "colour", "sold", "total_sold", "stock", "total_stock"
        ),
        [
            (None, "red", 3, 7, 0, 0),
            (None, "blue", 4, 7, None, 0),
            ("a", "red", None, None, 5, 5),
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    facts_df = spark.range(3000).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key", "id % 5 AS load"
    )
    lookup_df = table(
        spark,
        "key bigint, label string",
        [(7, "a"), (7, "b"), (None, "c"), (4, "d"), (-1, "e")],
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, without_broadcasts
):
    facts_df = spark.range(0, 64_000, numPartitions=64).selectExpr(
        "IF(id % 4 = 0, id, 7) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS label")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_stats_df = (
            lookup_join(facts_df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("label"))
        )
        assert (
            max(row_count for _, row_count, _ in partition_stats_df.collect())
            < 64_000 / 3
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, without_broadcasts):
    lookup_df = table(spark, "id bigint, label string", [(1, "é" * 5000), (2, None)])
    size_bytes = estimate_size_in_memory(lookup_df)
    assert size_bytes > 10_000
    for limit, expect_shuffle in ((size_bytes, False), (size_bytes - 1, True)):
        with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            assert (
                "SortMergeJoin"
                in get_physical_plan(lookup_join(spark.range(10), lookup_df, ["id"]))
            ) == expect_shuffle


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_nearest_labels_match_brute_force(spark, limit):
    rng = random.Random(limit)
    alphabet = "abcAéÉ -\N{WATER WAVE}"

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", *alphabet])
                + word[position + rng.randrange(2) :]
            )
        return word

    reference_labels = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), *range(2, 12), 150]
    }
    labels = {add_typos(word) for word in sorted(reference_labels) for _ in range(25)}
    expected = []
    for label in labels:
        candidates = (
            name for name in reference_labels if abs(len(name) - len(label)) <= limit
        )
        distance, name = min(
            ((edit_distance(label.lower(), name.lower()), name) for name in candidates),
            default=(99, ""),
        )
        expected += [(label, name, distance)] * (distance <= limit)

    input_dfs = (
        table(spark, "name string", [(name,) for name in names])
        for names in (labels, reference_labels)
    )
    assert_same_rows(find_nearest_labels(*input_dfs, "name", limit), expected)


def test_candidate_pairs_avoid_cross_join_for_short_labels(spark):
    names = [
        (first + second,)
        for first in "abcdefghijklmnopqrstuvwxyz"
        for second in "abcdefghijklmnopqrstuvwxyz0"
    ]
    labels_df = table(spark, "name string", names[:400])
    reference_df = table(spark, "name string", names[400:700])
    assert (
        generate_candidate_pairs(labels_df, reference_df, "name", 3).count() <= 4 * 400
    )


def test_sort_by_supports_categorical_order(spark):
    sizes_df = table(spark, "size string", [("L",), (None,), ("S",), ("XXL",), ("M",)])
    sorted_df = sort_by(sizes_df, CategoricalSortKey("size", ["S", "M", "L"]), "size")
    assert [row.size for row in sorted_df.collect()] == ["S", "M", "L", "XXL", None]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bitmap(
        spark.range(100_000), spark.range(0, 100_000, 20), "id"
    )
    assert unmatched_df.filter(
        "id % 20 = 0"
    ).isEmpty() and "Exchange hashpartitioning" not in get_physical_plan(candidates_df)
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 7000


def test_rank_by_count_gives_ties_equal_rank_and_leaves_gaps(spark):
    scores_df = table(
        spark,
        "team string, points bigint",
        [("a", 5), ("a", 5), ("a", 0), ("a", 9), ("b", 0)],
    )
    expected = [("a", 9, 1), ("a", 5, 2), ("a", 5, 2), ("a", 0, 4), ("b", 0, 1)]
    assert_same_rows(rank_by_count(scores_df, ["team"], "points", "place"), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = get_top_n_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2),
        ["odd"],
        ["-id"],
        2,
        "place",
    )
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = table(
        spark,
        "key int, day int, serial int, note string",
        [(1, 1, 9, "a"), (1, 2, 3, "b"), (1, 2, 4, None)],
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["day", "serial"]), [(1, 2, 4, None)]
    )


def test_sort_by_uses_code_point_order_with_nulls_last(spark):
    names_df = table(spark, "name string", [(None,), ("Île",), ("Pays",), ("est",)])
    assert [row.name for row in sort_by(names_df, "name").collect()] == [
        "Pays",
        "est",
        "Île",
        None,
    ]
    assert [row.name for row in sort_by(names_df, "-name").collect()] == [
        "Île",
        "est",
        "Pays",
        None,
    ]


def test_diff_uses_null_safe_comparison(spark):
    schema = "key int, shown int, hidden int"
    old_df = table(spark, schema, [(1, None, None), (2, 5, None), (3, 5, 5)])
    new_df = table(spark, schema, [(1, None, None), (2, 5, 0), (4, None, None)])
    expected = [(2, "changed", 5, 5), (3, "removed", 5, None), (4, "added", None, None)]
    assert_same_rows(diff_versions(old_df, new_df, ["key"], ["shown"]), expected)
