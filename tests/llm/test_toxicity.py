"""Tests for toxicity severity scoring. The toxic terms are synthetic nonsense words."""

import os

import numpy as np
from cohortlens.llm.ordinal import fit_ordinal
from cohortlens.llm.toxicity import fit_severity, score_severity
from tests.llm.support import (
    create_documents_df,
    edge_case_texts,
    generate_random_text,
    create_dirty_documents_df,
)
from tests.support import table

TOXIC_TERMS = ["zorg", "blarf", "quux", "wibble", "fnord"]
LONG_TOXIC_TEXT = " ".join(["zorg", *(f"filler{i}" for i in range(1500))])


def create_grades_df(spark, rows):
    return table(spark, "doc_id bigint, grade int", rows)


def scores(spark, model, texts):
    return sorted(
        score_severity(
            create_documents_df(spark, dict(enumerate(texts))), model
        ).collect()
    )


def fit_model_with_extra_examples(spark, extra_examples):
    """Fit a model on 20 texts per toxic term, 900 clean texts and the (text, label) pairs in ``extra_examples``."""
    examples = [
        (
            f"{generate_random_text(doc_id, 30)} {TOXIC_TERMS[doc_id % 5] if doc_id < 100 else ''}",
            int(doc_id < 100),
        )
        for doc_id in range(1000)
    ]
    texts, labels = zip(*examples, *extra_examples)
    return fit_severity(
        create_documents_df(spark, dict(enumerate(texts))),
        create_grades_df(spark, list(enumerate(labels))),
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.7, 1.5, 3])
    thresholds = np.array([0.5, 2, 4])
    features = rng.random((40_000, 4)) < 0.3
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(*np.nonzero(features), labels, 4, penalty=0.25)
    assert np.allclose(model.weights, weights, atol=0.07) and np.allclose(
        model.thresholds, thresholds, atol=0.07
    )


def test_learns_term_severity_from_graded_labels(spark):
    texts = {
        doc_id: f"{generate_random_text(doc_id, 30)} {['', *TOXIC_TERMS][doc_id % 4]}"
        for doc_id in range(400)
    }
    model = fit_severity(
        create_documents_df(spark, texts),
        create_grades_df(spark, [(doc_id, doc_id % 4) for doc_id in texts]),
    )
    scored_rows = scores(
        spark, model, ["harmless", "a ZORG!", "«blarf»", "so…quux", "zorgs and unzorg"]
    )
    assert [
        (row.grade, round(row.expected_severity), row.kept) for row in scored_rows
    ] == [
        (0, 0, True),
        (1, 1, False),
        (2, 2, False),
        (3, 3, False),
        (0, 0, True),
    ]


def test_severity_from_binary_labels_increases_with_toxic_terms_and_ignores_padding(
    spark,
):
    terms_by_doc = {
        doc_id: (TOXIC_TERMS * 2)[doc_id % 5 :][: max(doc_id % 8 - 2, 0)]
        for doc_id in range(480)
    }
    texts = {
        doc_id: " ".join([generate_random_text(doc_id, 30), *terms])
        for doc_id, terms in terms_by_doc.items()
    }
    labels = [(doc_id, int(bool(terms))) for doc_id, terms in terms_by_doc.items()] + [
        (3, 0),
        (0, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_severity(
        create_dirty_documents_df(spark, texts),
        create_grades_df(spark, labels),
        max_examples=400,
    )
    scored_rows = scores(
        spark,
        model,
        [
            None,
            "",
            "zorg",
            "zorg quux",
            " ".join(TOXIC_TERMS),
            f"{'calm ' * 200_000} fnord",
        ],
    )
    assert [row.grade for row in scored_rows] == [0, 0, 1, 2, 3, 1]


def test_deduplicates_training_examples(spark):
    duplicates = [(LONG_TOXIC_TEXT, 1)] * 290 + [
        (f" {LONG_TOXIC_TEXT.upper()}\n", 1)
    ] * 10
    baseline_model = fit_model_with_extra_examples(spark, duplicates[:1])
    duplicates_model = fit_model_with_extra_examples(
        spark, [(LONG_TOXIC_TEXT, 0), *duplicates]
    )
    test_texts = [*TOXIC_TERMS, LONG_TOXIC_TEXT.removeprefix("zorg")]
    scored_rows = scores(spark, duplicates_model, test_texts)
    assert [row.toxic for row in scored_rows] == [True] * len(TOXIC_TERMS) + [False]
    assert scored_rows == scores(spark, baseline_model, test_texts)


def test_near_duplicates_do_not_evict_toxic_terms_from_vocabulary(spark):
    model = fit_model_with_extra_examples(
        spark, [(f"{LONG_TOXIC_TEXT} edition{i}", 1) for i in range(300)]
    )
    assert [
        row.toxic
        for row in scores(spark, model, [*TOXIC_TERMS, generate_random_text(5000, 30)])
    ] == [True] * len(TOXIC_TERMS) + [False]
    assert len(model.terms) == len({*LONG_TOXIC_TEXT.split(), *TOXIC_TERMS})


def test_keeps_all_documents_when_trained_without_toxic_examples(spark):
    docs_df = create_dirty_documents_df(spark, edge_case_texts())
    for labels in ([], [(0, 0), (1, 0)]):
        scored_rows = score_severity(
            docs_df, fit_severity(docs_df, create_grades_df(spark, labels))
        ).collect()
        assert len(scored_rows) == docs_df.count() and all(
            row.kept and row.expected_severity == 0 for row in scored_rows
        )
    empty_df = create_documents_df(spark, {})
    assert (
        score_severity(
            empty_df, fit_severity(empty_df, create_grades_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
