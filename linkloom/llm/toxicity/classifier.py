"""Train a toxicity classifier on labelled documents and use it to score a corpus.

Insults often target identity groups, so a naive classifier learns that mentioning a group is toxic.
Training therefore uses counterfactual logit pairing: labelled sentences are paired with copies that
mention a different group, and any difference between the two scores is penalised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    temporary_tables,
)
from linkloom.functions.draws import DEFAULT_SEED, seeded_hash
from linkloom.llm.common.batches import split_batches, map_texts, to_utf8_bytes
from linkloom.llm.common.tables import (
    bounded_sample,
    repartition_across_cores,
    unique_column_name,
)
from linkloom.llm.toxicity.counterfactuals import (
    IDENTITY_GROUPS,
    generate_counterfactuals,
)
from linkloom.llm.toxicity.logistic import SparseMatrix, fit_weights, sigmoid
from linkloom.llm.toxicity.terms import count_terms

THRESHOLD = 0.5

# Feature selection: a term must be over _MIN_RATIO times as frequent in toxic texts, with a G-test
# statistic above _MIN_EVIDENCE (a p-value of about 1/70).
_MIN_RATIO, _MIN_EVIDENCE = 2.0, 6.0
_L2_PENALTY = 0.3
# The constant feature is large so that L2 regularization barely shrinks the intercept.
_INTERCEPT_SCALE = 5.0
_SPARSE_FEATURES_SCHEMA = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over text length and each term's log count and length-normalized count.

    Term features are scaled by how much more frequent the term is in toxic texts, which helps the
    model learn from few labels.
    """

    vocabulary: list[str]
    scales: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as empty."""
        return map_texts(
            lambda texts: sigmoid(self.features(texts).times(self.weights)),
            text,
            "double",
        )

    def features(self, texts: list[bytes]) -> SparseMatrix:
        """Build a sparse feature matrix with one row per text."""
        _, rows, terms, counts, n_words = count_terms(
            texts, pa.array(self.vocabulary, pa.string())
        )
        all_rows = np.arange(len(texts))
        length_norms = np.sqrt((n_words + 20) / 100)
        coo_entries = [
            (all_rows, np.full(len(texts), 0), np.full(len(texts), _INTERCEPT_SCALE)),
            (all_rows, np.full(len(texts), 1), np.log(length_norms)),
            (rows, 2 + 2 * terms, self.scales[terms] * np.log1p(counts)),
            (rows, 3 + 2 * terms, self.scales[terms] * counts / length_norms[rows]),
        ]
        return SparseMatrix(*map(np.concatenate, zip(*coo_entries)), len(texts))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    max_examples: int = 20_000,
    max_pairs: int = 50_000,
) -> ToxicityModel:
    """Fit a model to ``(doc_id, text)`` and ``(doc_id, toxic)``, using only the text as features.

    ``pairing`` is the weight of the counterfactual penalty, which trades accuracy for equal scores
    when ``identity_groups`` are swapped. Training uses a random sample of at most ``max_examples``
    labelled documents and ``max_pairs`` sentence pairs, which bounds the data that is broadcast and
    collected. Every term in that sample that passes feature selection is used.

    Null ids and labels are skipped. Each id yields one example, which is toxic if any of its labels
    is, and uses the last of its texts in sort order. With no labels, every text gets a low score.
    """
    with temporary_tables(documents.sparkSession):
        examples, class_counts = materialize_with_metrics(
            _build_training_examples(documents, labels, max_examples),
            n_toxic=F.count_if("toxic"),
            n_clean=F.count_if(~F.col("toxic")),
        )
        examples = repartition_across_cores(examples)
        model = _init_model(examples, **class_counts)
        feature_table = (
            _extract_features(examples, model, "toxic").toArrow().sort_by("doc_id")
        )
        counterfactuals, n_pairs = materialize_with_count(
            generate_counterfactuals(examples, identity_groups)
        )
        counterfactuals = bounded_sample(
            counterfactuals, n_pairs, max_pairs, F.struct("sentence", "swapped")
        )
        differences = _compute_pair_differences(counterfactuals, model)
    if not len(feature_table):
        return replace(model, weights=np.array([-1.0, 0.0]))
    targets = feature_table["toxic"].to_numpy()
    n_features = len(model.weights)
    fitted_weights = fit_weights(
        _to_sparse_matrix(feature_table),
        targets,
        differences,
        n_features,
        pairing,
        _L2_PENALTY,
    )
    return replace(model, weights=fitted_weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column, from 0 to 1, computed on each row's full ``text``.

    Null text is scored as empty. All rows and columns are preserved, and empty input produces empty
    output.
    """
    return repartition_across_cores(documents).withColumn("score", model.score("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose full ``text`` scores below ``threshold``, with all their columns.

    Null text is scored as empty. Duplicate rows are scored independently, and empty input produces
    empty output.
    """
    score_col = unique_column_name(documents, "score")
    scored_df = repartition_across_cores(documents).withColumn(
        score_col, model.score("text")
    )
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(seeded_hash(DEFAULT_SEED, "doc_id")).limit(
        max_examples
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _init_model(examples: DataFrame, n_toxic: int, n_clean: int) -> ToxicityModel:
    """Build a zero-weight model from the terms significantly more frequent in toxic examples."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 << 20):
            term_counts = count_terms(batch["text"].to_pylist())
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[term_counts.texts]
            toxic_freq, clean_freq = (
                np.bincount(
                    term_counts.terms[mask], minlength=len(term_counts.vocabulary)
                )
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "term": term_counts.vocabulary,
                    "toxic": toxic_freq,
                    "clean": clean_freq,
                }
            )

    texts = examples.select(to_utf8_bytes("text").alias("text"), "toxic")
    partial_counts = texts.mapInArrow(
        count_document_frequencies, "term string, toxic long, clean long"
    )
    terms = partial_counts.groupBy("term").agg(
        *(F.sum(label).alias(label) for label in ("toxic", "clean"))
    )

    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    log_ratio = F.log((toxic_freq / prior + 1) / (clean_freq / (1 - prior) + 1))
    g_statistic = 2 * sum(
        observed
        * F.log(
            F.greatest(observed, F.lit(1)) / (class_prior * (toxic_freq + clean_freq))
        )
        for observed, class_prior in ((toxic_freq, prior), (clean_freq, 1 - prior))
    )
    significant_terms = terms.filter(
        (g_statistic > _MIN_EVIDENCE) & (log_ratio > np.log(_MIN_RATIO))
    )
    term_scales = significant_terms.select(
        "term", ((log_ratio / 3) ** 2).alias("scale")
    )
    vocab_table = term_scales.toArrow().sort_by("term")
    weights = np.zeros(2 + 2 * len(vocab_table))
    return ToxicityModel(
        vocab_table["term"].to_pylist(), vocab_table["scale"].to_numpy(), weights
    )


def _extract_features(df: DataFrame, model: ToxicityModel, flag_col: str) -> DataFrame:
    """Return ``(doc_id, <flag_col>, columns, values)`` with the features of each row's ``text``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = model.features(batch["text"].to_pylist())
            order = np.argsort(matrix.rows, kind="stable")
            offsets = np.searchsorted(
                matrix.rows[order], np.arange(len(batch) + 1)
            ).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, array[order].astype(dtype))
                for array, dtype in (
                    (matrix.columns, np.int32),
                    (matrix.values, np.float32),
                )
            )
            names = ["doc_id", flag_col, "columns", "values"]
            yield pa.record_batch(
                [batch["doc_id"], batch[flag_col], *list_arrays], names
            )

    texts = df.select(
        F.col("doc_id").cast("long"), flag_col, to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        featurize, f"doc_id long, {flag_col} boolean, {_SPARSE_FEATURES_SCHEMA}"
    )


def _compute_pair_differences(
    counterfactuals: DataFrame, model: ToxicityModel
) -> SparseMatrix:
    """Return each sentence's features minus those of its counterfactual."""
    unpivoted_df = counterfactuals.selectExpr(
        "xxhash64(sentence, swapped) AS doc_id",
        "stack(2, false, sentence, true, swapped) AS (is_swapped, text)",
    )
    feature_table = _extract_features(unpivoted_df, model, "is_swapped").toArrow()
    pair_ids, pair_indices = np.unique(
        feature_table["doc_id"].to_numpy(), return_inverse=True
    )
    rows, columns, values, _ = _to_sparse_matrix(feature_table)
    signs = np.where(feature_table["is_swapped"].to_numpy(), -1, 1)
    return SparseMatrix(
        pair_indices[rows], columns, signs[rows] * values, len(pair_ids)
    )


def _to_sparse_matrix(feature_table: pa.Table) -> SparseMatrix:
    columns, values = (
        feature_table[name].combine_chunks() for name in ("columns", "values")
    )
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return SparseMatrix(*(array.to_numpy() for array in coo_arrays), len(feature_table))
