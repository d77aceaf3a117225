import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cohortlens.llm.line_dedup import drop_common_lines, drop_seen_lines
from cohortlens.llm.sorted_runs import KEY_COLUMNS, SortedRuns
from cohortlens.operators.joins import sort_merge_join
from tests.llm.support import (
    ascii_lower,
    create_documents_df,
    edge_case_texts,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_line_dedup(texts, min_chars, min_docs):
    lines_by_doc = {
        doc_id: [
            (line, ascii_lower(line).strip(" \t\r\x0b\x0c"))
            for line in (text or "").split("\n")
        ]
        for doc_id, text in texts.items()
    }
    doc_ids_by_line, rows = defaultdict(set), []
    for doc_id, doc_lines in lines_by_doc.items():
        for _, normalized in doc_lines:
            doc_ids_by_line[normalized].add(doc_id)
    for doc_id, doc_lines in lines_by_doc.items():
        retained_lines = [
            line
            for line, normalized in doc_lines
            if len(normalized) < min_chars
            or len(doc_ids_by_line[normalized]) < min_docs
            or doc_id == max(doc_ids_by_line[normalized])
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return rows


def create_line_hashes_df(spark, doc_id, num_hashes):
    return spark.range(num_hashes).selectExpr(
        "id AS high", "-id AS low", f"{doc_id}L AS doc_id"
    )


def test_handles_edge_case_texts_and_dirty_rows(spark):
    cleaned_df = drop_common_lines(
        create_dirty_documents_df(spark, edge_case_texts()), least_docs=3, batches=2
    )
    assert_same_rows(cleaned_df, reference_line_dedup(edge_case_texts(), 40, 3))


@pytest.mark.parametrize("batches", [1, 4])
def test_length_and_frequency_thresholds_hold_for_any_batch_count(
    spark, without_broadcasts, batches
):
    rng = random.Random(1)
    line_pool = [
        f"{i:02}" + char * length
        for i in range(12)
        for char in "aAéÉ😀"
        for length in (37, 38)
    ]
    texts = {
        doc_id: "\n".join(
            rng.choice(["", " \t"]) + rng.choice(line_pool) + rng.choice(["", "\r"])
            for _ in range(6)
        )
        for doc_id in range(80)
    }
    texts |= {
        doc_id: "\n".join(["one line that a document says over and over again"] * 9)
        for doc_id in range(80, 84)
    }
    assert_same_rows(
        drop_common_lines(create_documents_df(spark, texts), batches=batches),
        reference_line_dedup(texts, 40, 5),
    )


def test_sorted_runs_compact_by_level_resume_and_join_without_shuffle(spark, tmp_path):
    for batch_id in range(5):
        SortedRuns(spark, str(tmp_path), buckets=2, fan_in=2).add(
            batch_id, create_line_hashes_df(spark, 100 + batch_id, 2 + batch_id)
        )
    runs = SortedRuns(spark, str(tmp_path), buckets=9, fan_in=2)
    assert [(run.first, run.last, run.level) for run in runs.runs] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    for part_file in tmp_path.glob("run-*/part-*"):
        hashes = pq.read_table(part_file)["high"].to_pylist()
        assert hashes == sorted(hashes)

    runs.add(4, create_line_hashes_df(spark, 104, 6))
    assert_same_rows(
        runs.common(create_line_hashes_df(spark, 0, 9), 3),
        [(0, 0, 100), (1, -1, 100), (2, -2, 101), (3, -3, 102)],
    )
    with runs._opened(runs.runs) as (old_df, new_df):
        plan = get_physical_plan(
            sort_merge_join(new_df, old_df, KEY_COLUMNS, "left_anti")
        )
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="before batch 5"):
        runs.add(6, create_line_hashes_df(spark, 1, 1))


def test_incremental_batch_is_deduplicated_against_earlier_batches(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), buckets=2)
    first_batch_df = drop_seen_lines(
        create_documents_df(spark, {1: "menu\none", 2: "menu"}),
        runs,
        0,
        least_chars=3,
        least_docs=3,
    )
    assert_same_rows(first_batch_df, [(1, "menu\none", 2, 0), (2, "menu", 1, 0)])
    second_batch_df = drop_seen_lines(
        create_documents_df(spark, {3: "MENU\none"}),
        runs,
        1,
        least_chars=3,
        least_docs=3,
    )
    assert_same_rows(second_batch_df, [(3, "one", 2, 1)])


def test_empty_table_and_texts_without_long_lines(spark):
    assert drop_common_lines(create_documents_df(spark, {})).collect() == []
    assert_same_rows(
        drop_common_lines(create_documents_df(spark, {1: None})), [(1, "", 1, 0)]
    )
