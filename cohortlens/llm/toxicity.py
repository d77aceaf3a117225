"""Score text toxicity with ordinal regression on binary bag-of-words features.

A term is a lowercased run of letters and digits. Each term counts once per text, regardless of position,
and all weights are non-negative, so padding abusive content with benign text cannot lower its score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    sorted_unique,
)
from cohortlens.llm.corpus import (
    join_to_documents,
    bounded_sample,
    collapse_whitespace,
    materialize,
    select_texts,
)
from cohortlens.llm.ordinal import OrdinalModel, fit_ordinal
from cohortlens.llm.tasks import Columns, map_texts
from cohortlens.llm.words import split_words
from cohortlens.session import checkpoint

MAX_EXAMPLES = 50_000
# With binary labels, the abusive term counts at which a flagged text is graded moderate and severe.
SEVERITY_STEPS = (2, 4)

_IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class SeverityModel:
    """Hashes of the terms that predict toxicity, and the ordinal regression fitted on them."""

    terms: np.ndarray
    regression: OrdinalModel


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.1,
    unique_ids: bool = False,
) -> SeverityModel:
    """Fit a severity model on ``labels`` (doc_id, grade), where 0 is clean and higher grades are more toxic.

    Binary labels carry no severity, so it is inferred: a term is abusive if most texts containing it are
    flagged, and flagged texts are graded 1 to 3 by their number of abusive terms (``SEVERITY_STEPS``).

    Texts are deduplicated, then at most ``max_examples`` are sampled by a hash of their ids. Feature
    selection runs in Spark, and only each example's selected terms are collected for the fit.

    Null and negative grades are ignored, and a document with several grades gets the highest. Without toxic
    examples, the model predicts every text as non-toxic. Documents are read with ``corpus.select_texts``.
    """
    texts = select_texts(docs, unique_ids)
    doc_grades = (
        labels.select("doc_id", "grade")
        .filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    deduplicated = checkpoint(
        _deduplicate_labelled_texts(
            join_to_documents(texts, checkpoint(doc_grades), "inner")
        )
    )
    sampled = checkpoint(bounded_sample(deduplicated, "doc_id", max_examples))
    examples = materialize(
        join_to_documents(texts, sampled, "inner").withColumn(
            "text", F.make_valid_utf8("text")
        ),
        "labelled",
    )
    terms = _select_predictive_terms(examples)
    if not len(terms):
        return SeverityModel(terms, OrdinalModel(np.zeros(0), np.array([np.inf])))

    rows, features, grades = _build_design_matrix(examples, terms)
    if grades.max() == 1:
        is_abusive = 2 * np.bincount(features, grades[rows]) > np.bincount(features)
        abusive_term_counts = np.bincount(
            rows[is_abusive[features]], minlength=len(grades)
        )
        grades = grades * (
            1 + np.searchsorted(SEVERITY_STEPS, abusive_term_counts, side="right")
        )
    return SeverityModel(
        terms, fit_ordinal(rows, features, grades, len(terms), penalty)
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, expected_severity, grade (the median), toxic_chance, toxic and kept for each row.

    A text is toxic, and not kept, if the probability of a grade above 0 exceeds ``threshold``. Null and
    empty texts have no terms, and long texts are not truncated. Rows are scored independently: null and
    duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        rows, features = _match_terms(batch["text"], model.terms)
        probs = model.regression.chances_above(
            np.bincount(rows, model.regression.weights[features], len(batch))
        )
        is_toxic = probs[:, 0] > threshold
        return (
            batch["doc_id"],
            probs.sum(axis=1),
            (probs > 0.5).sum(axis=1),
            probs[:, 0],
            is_toxic,
            ~is_toxic,
        )

    schema = "doc_id long, expected_severity double, grade int, toxic_chance double, toxic boolean, kept boolean"
    return map_texts(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")),
        score_batch,
        schema,
    )


def _deduplicate_labelled_texts(labelled_df: DataFrame) -> DataFrame:
    """Return the lowest doc_id and modal grade (highest on ties) per text, after normalising case and whitespace.

    Duplicates are not independent evidence: benign words in a heavily duplicated text would appear to predict toxicity.
    """
    digest = F.sha2(
        F.lower(F.trim(collapse_whitespace(F.make_valid_utf8("text")))), 256
    )
    by_digest = labelled_df.groupBy(F.unhex(digest).alias("digest"))
    modal_grade = -F.mode(-F.col("grade"), deterministic=True)
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), modal_grade.alias("grade")
    ).drop("digest")


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of non-alphanumeric ASCII and the punctuation in U+0080-U+00BF and U+2000-U+203F."""
    separators = _IS_SEPARATOR[data]
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    separators[latin1_starts[:, None] + np.arange(2)] = True
    separators[
        general_punct_starts[data[general_punct_starts + 1] == 0x80, None]
        + np.arange(3)
    ] = True
    return separators


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    words = split_words(pc.utf8_lower(texts), _is_separator)
    return np.repeat(np.arange(len(texts)), words.counts), words.hashes().view(np.int64)


def _match_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, index into ``terms``) pairs for the terms found in ``texts``."""
    rows, hashes = _extract_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    return np.divmod(
        sorted_unique(rows[term_indices >= 0] << 32 | term_indices[term_indices >= 0]),
        1 << 32,
    )


def _select_predictive_terms(examples: DataFrame) -> np.ndarray:
    """Select the terms significantly overrepresented in toxic examples, correcting for multiple comparisons.

    The test statistic is the log-likelihood ratio of the term's own toxicity rate against the base rate.
    """

    def count_terms(batch: pa.RecordBatch) -> Columns:
        rows, hashes = _extract_terms(batch["text"])
        encoded = pa.array(hashes).dictionary_encode()
        rows, term_indices = np.divmod(
            sorted_unique(rows << 32 | encoded.indices.to_numpy()), 1 << 32
        )
        toxic_indices = term_indices[batch["grade"].to_numpy()[rows] > 0]
        return (
            encoded.dictionary,
            np.bincount(term_indices),
            np.bincount(toxic_indices, minlength=len(encoded.dictionary)),
        )

    base_rate = (
        examples.select(F.avg((F.col("grade") > 0).cast("double"))).first()[0] or 0.0
    )
    counts = map_texts(examples, count_terms, "term long, n long, toxic long").groupBy(
        "term"
    )
    totals = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    candidates = checkpoint(
        totals.filter((F.col("toxic") > 1) & (F.col("toxic") > F.col("n") * base_rate))
    )
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (F.col("n") * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (F.col("toxic"), base_rate),
            (F.col("n") - F.col("toxic"), 1 - base_rate),
        )
    )
    significant = candidates.filter(
        log_likelihood_ratio > math.log(max(candidates.count(), 1))
    )
    return np.sort(significant.select("term").toArrow()["term"].to_numpy())


def _build_design_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and feature indices of the sparse design matrix, and each row's grade, ordered by doc_id."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        rows, features = _match_terms(batch["text"], terms)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        return (
            batch["doc_id"],
            batch["grade"],
            to_binary_array(features.astype(np.int32), offsets),
        )

    table = (
        map_texts(examples, featurize, "doc_id long, grade long, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = to_byte_buffer(table["features"].combine_chunks())
    features = data.view(np.int32)
    rows = np.repeat(np.arange(len(table)), np.diff(offsets) // features.itemsize)
    return rows, features.astype(np.int64), table["grade"].to_numpy()
