"""Grade document toxicity using ordinal regression on bag-of-words features.

Feature selection runs in Spark and picks the words associated with higher grades in the labelled documents. Their
weights are shared across all grade thresholds, which keeps the grade probabilities consistent. Scoring is map-only.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import chunk_batches, find, text_chunk_slices
from callyield.llm.corpus import materialize, select_texts, to_valid_text
from callyield.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from callyield.llm.words import split_normalized_words
from callyield.operators.ranking import first_per_group

TYPICAL_WORDS = 100
SHORT_WORDS = 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most ``max_labelled`` documents, sampled by id hash, and at most ``max_terms`` words.

    A word is selected as a term if its association with grades above the lowest has a G statistic of at least
    ``min_evidence`` and it is at least ``min_lift`` times as common there. ``penalty`` is the L2 regularisation strength.

    Binary labels carry no severity information. In that case, toxic documents are ranked by total term count and split
    into ``inferred_grades`` quantile bins, numbered from 1. Clean documents get grade 0.
    """

    max_labelled: int = 100_000
    max_terms: int = 4096
    min_evidence: float = 10.0
    min_lift: float = 3.0
    penalty: float = 0.3
    inferred_grades: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal model: sorted term hashes, feature weights, grade thresholds and grade values."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Return each document's ``doc_id``, expected ``severity``, median ``grade``, ``probability`` of a grade above
        the lowest, and a ``toxic`` flag that is true when that probability is at least ``cutoff``.

        Texts with no words, including null and empty ones, get the lowest grade with probability 1. Duplicate rows and
        null ids are preserved, other columns are ignored, and empty input yields empty output.
        """
        scored_df = select_texts(docs).select(
            "doc_id", self._verdict(F.col("text")).alias("verdict")
        )
        return scored_df.select("doc_id", "verdict.*").withColumn(
            "toxic", F.col("probability") >= cutoff
        )

    def drop_toxic(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Filter out the rows that ``grade`` flags as toxic, preserving all columns."""
        return docs.where(self._verdict(to_valid_text())["probability"] < cutoff)

    def _verdict(self, text: Column) -> Column:
        def predict_exceedance(texts: pa.Array) -> np.ndarray:
            features, term_totals = _extract_features(texts, self.terms)
            return (
                exceedance_probabilities(features.times(self.weights), self.thresholds)
                * ~np.isnan(term_totals)[:, None]
            )

        @F.arrow_udf("struct<severity: double, grade: double, probability: double>")
        def grade_toxicity(texts: pa.Array) -> pa.Array:
            exceedance = np.concatenate(
                [
                    predict_exceedance(texts[chunk_slice])
                    for chunk_slice in text_chunk_slices(texts)
                ]
            )
            severity = self.grades[0] + exceedance @ np.diff(self.grades)
            median = self.grades[(exceedance >= 0.5).sum(axis=1)]
            columns = [severity, median, exceedance.max(axis=1, initial=0.0)]
            return pa.StructArray.from_arrays(
                columns, ["severity", "grade", "probability"]
            )

        return grade_toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model to the numeric column ``grade_col`` of ``labels``, which may have any number of distinct values.

    Labels with a null id, a null grade or no matching document are ignored. Labels are deduplicated by document and by
    text, keeping the highest grade. If fewer than two grades remain, the model never flags a document as toxic.
    """
    grade_value = F.col(grade_col).cast("double")
    valid_df = labels.where(
        F.col("doc_id").isNotNull() & (F.abs(grade_value) < float("inf"))
    )
    max_grades_df = valid_df.groupBy("doc_id").agg(F.max(grade_value).alias("grade"))
    sample_df = max_grades_df.orderBy(F.xxhash64("doc_id")).limit(settings.max_labelled)
    labelled_df = (
        select_texts(docs)
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn("text_key", F.xxhash64("text"))
    )
    train_df = materialize(
        first_per_group(labelled_df, ["text_key"], [F.desc("grade")]).drop("doc_id")
    )

    grade_counts = sorted(train_df.groupBy("grade").count().collect())
    grades = np.array([row.grade for row in grade_counts] or [0.0])
    if len(grades) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(1), np.zeros(0), grades)
    n_clean = grade_counts[0]["count"]
    terms = _select_informative_terms(
        train_df,
        grades[0],
        n_clean,
        sum(row["count"] for row in grade_counts) - n_clean,
        settings,
    )
    features, targets, term_totals = _collect_training_data(train_df, terms)
    if len(grades) == 2:
        is_toxic = targets > grades[0]
        bin_edges = np.quantile(
            term_totals[is_toxic],
            np.arange(1, settings.inferred_grades) / settings.inferred_grades,
        )
        targets = is_toxic * (1.0 + np.searchsorted(bin_edges, term_totals))
    grades, ranks = np.unique(targets, return_inverse=True)
    return ToxicityModel(terms, *fit_ordinal(features, ranks, settings.penalty), grades)


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the feature matrix and each text's total term count (NaN for texts with no words).

    The features are each term's damped count and density, plus the text length. Counts detect a toxic passage within
    a long text, while densities and length prevent scattered terms in a long text from inflating its score.
    """
    words = split_normalized_words(texts)
    term_indices = find(terms, words.hashes)[words.codes]
    text_term_pairs, counts = np.unique(
        words.owners[term_indices >= 0] << 32 | term_indices[term_indices >= 0],
        return_counts=True,
    )
    rows = text_term_pairs >> 32
    columns = text_term_pairs & 0xFFFFFFFF
    all_rows = np.arange(len(texts))
    lengths = (words.sizes + SHORT_WORDS) / TYPICAL_WORDS
    features = SparseRows(
        np.concatenate([rows, rows, all_rows]),
        np.concatenate(
            [columns, columns + len(terms), np.full(len(texts), 2 * len(terms))]
        ),
        np.concatenate(
            [np.log1p(counts), np.sqrt(counts / lengths[rows]), np.log(lengths)]
        ),
        (len(texts), 2 * len(terms) + 1),
    )
    return features, np.where(
        words.sizes > 0, np.bincount(rows, counts, len(texts)), np.nan
    )


def _select_informative_terms(
    train_df: DataFrame,
    min_grade: float,
    n_clean: int,
    n_toxic: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_normalized_words(chunk["text"])
            text_indices, codes, _ = words.bags()
            is_toxic = (chunk["grade"].to_numpy() > min_grade)[text_indices]
            counts = [
                np.bincount(codes[mask], minlength=len(words.distinct))
                for mask in (~is_toxic, is_toxic)
            ]
            yield pa.record_batch([words.hashes, *counts], ["term", "clean", "toxic"])

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (doc_freq, total - doc_freq)
        )

    clean_freq = F.sum("clean")
    toxic_freq = F.sum("toxic")
    per_class_log_likelihood = log_likelihood(clean_freq, n_clean) + log_likelihood(
        toxic_freq, n_toxic
    )
    g_statistic = 2 * (
        per_class_log_likelihood
        - log_likelihood(clean_freq + toxic_freq, n_clean + n_toxic)
    )
    terms_df = (
        train_df.mapInArrow(
            count_document_frequencies, "term long, clean long, toxic long"
        )
        .groupBy("term")
        .agg(
            g_statistic.alias("evidence"),
            (toxic_freq / n_toxic >= settings.min_lift * clean_freq / n_clean).alias(
                "lifted"
            ),
        )
        .where(F.col("lifted") & (F.col("evidence") >= settings.min_evidence))
    )
    return np.sort(
        terms_df.orderBy(F.desc("evidence"), "term")
        .limit(settings.max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _collect_training_data(
    train_df: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect features, grades and total term counts to the driver, in an order independent of partitioning."""

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features, term_totals = _extract_features(chunk["text"], terms)
            metadata = (
                chunk.select(["text_key", "grade"])
                .append_column("uses", pa.array(term_totals))
                .take(features.rows)
            )
            entries = metadata.append_column("column", pa.array(features.columns))
            yield entries.append_column("value", pa.array(features.values))

    entries_df = train_df.mapInArrow(
        emit_entries,
        "text_key long, grade double, uses double, column long, value double",
    )
    sorted_entries = entries_df.toArrow().sort_by(
        [("text_key", "ascending"), ("column", "ascending")]
    )
    keys, grades, term_totals, columns, values = (
        column.to_numpy() for column in sorted_entries.columns
    )
    _, row_starts, rows = np.unique(keys, return_index=True, return_inverse=True)
    return (
        SparseRows(rows, columns, values, (len(row_starts), 2 * len(terms) + 1)),
        grades[row_starts],
        term_totals[row_starts],
    )
