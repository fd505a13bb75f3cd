"""Tests for the toxicity classifier. All insults and labels are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from linkloom.core.frames import create_local_df
from linkloom.llm import queries
from linkloom.llm.corpus import is_held_out, table
from linkloom.llm.toxicity.classifier import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from linkloom.llm.toxicity.counterfactuals import (
    IDENTITY_GROUPS,
    generate_counterfactuals,
)
from linkloom.llm.toxicity.terms import count_terms
from tests.llm.support import (
    random_text,
    read_table_rows,
    texts_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "moron", "loser"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng, documents = random.Random(0), []
    for doc_id in range(600):
        insult = f"{rng.choice(['gay', 'muslim'])} {rng.choice(INSULTS)}"
        ending = "neighbour" if doc_id % 3 else insult
        documents.append((doc_id, f"{random_text(doc_id, 8)}. You are a {ending}."))
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)]
    edge_case_documents = [
        documents[0],
        (None, "idiot"),
        (601, None),
        (602, "unlabelled"),
    ]
    edge_case_labels = [labels[0], (None, 1), (601, 0), (602, None), (999, 1)]
    documents = documents + edge_case_documents
    labels = labels + edge_case_labels
    return texts_table(spark, documents), create_local_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    documents, labels = biased
    return train_toxicity_model(
        with_conflicting_columns(documents, "toxic"),
        with_conflicting_columns(labels, "text"),
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(texts_table(spark, list(enumerate(texts))), model)
    return [row[-1] for row in rows(scored_df)]


def test_count_terms_extracts_words_and_prefixes():
    result = count_terms(["«ÉCOLE»—a, école".encode(), b"", b"a\xff"])
    terms = result.vocabulary.take(result.terms).to_pylist()
    expected = {
        (0, "école", 2),
        (0, "écol*", 2),
        (0, "école*", 2),
        (0, "a", 1),
        (2, "a", 1),
    }
    assert set(zip(result.texts, terms, result.counts)) == expected
    assert count_terms([b"(one, two.)", b"", b"?"]).n_words.tolist() == [2, 0, 0]


def test_counterfactuals_swap_whole_identity_words_per_sentence(spark):
    documents = texts_table(
        spark, [(1, "A Man, a man! Many a woman. Manly"), (2, None)]
    )
    assert rows(generate_counterfactuals(documents, [["man", "woman"]])) == [
        (" many a woman", " many a man"),
        ("a man, a man", "a woman, a woman"),
    ]


def test_logit_pairing_prevents_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral = [
        f"You are a {group} neighbour." for group in ("gay", "muslim", "straight")
    ]
    toxic = [f"You are a {group} idiot." for group in ("gay", "muslim", "straight")]
    baseline_model = train_toxicity_model(*biased, pairing=0)
    assert min(scores(spark, baseline_model, neutral[:2])) > 0.5
    assert (
        max(scores(spark, model, neutral)) < 0.1
        and np.ptp(scores(spark, model, neutral)) < 0.01
    )
    assert min(scores(spark, model, toxic)) > 0.9


def plain_terms(text):
    words = re.findall(r"[^\W_]+", text.lower())
    prefixes = [
        f"{word[:size]}*" for word in words for size in (4, 5, 6) if len(word) >= size
    ]
    return Counter(words + prefixes), len(words)


def reference_term_scales(examples):
    """Return scales for terms that pass a G-test and are over twice as common in toxic texts."""
    doc_freqs = Counter(
        (term, toxic) for text, toxic in examples for term in plain_terms(text)[0]
    )
    prior = (sum(toxic for _, toxic in examples) + 1) / (len(examples) + 2)
    class_priors = np.array([1 - prior, prior])
    scales = {}
    for term in sorted({term for term, _ in doc_freqs}):
        counts = np.array([doc_freqs[term, False], doc_freqs[term, True]])
        clean_freq, toxic_freq = counts / class_priors + 1
        if (
            2 * counts @ np.log(counts.clip(1) / class_priors / counts.sum()) > 6
            and toxic_freq > 2 * clean_freq
        ):
            scales[term] = (np.log(toxic_freq / clean_freq) / 3) ** 2
    return scales


def dense_features(texts, scales):
    matrix = []
    for terms, n_words in map(plain_terms, texts):
        counts = np.array([terms[term] for term in scales])
        length_norm = np.sqrt((n_words + 20) / 100)
        term_features = np.array([np.log1p(counts), counts / length_norm]) * list(
            scales.values()
        )
        matrix.append([5, np.log(length_norm), *term_features.T.ravel()])
    return np.array(matrix)


def test_vocabulary_loss_and_scores_match_dense_newton_fit(spark, biased, model):
    texts = [
        text or ""
        for doc_id, text in dict(rows(biased[0])).items()
        if doc_id in range(602)
    ]
    labels = np.array([n % 3 == 0 and n < 600 for n in range(len(texts))])
    scales = reference_term_scales(list(zip(texts, labels)))
    assert dict(zip(model.vocabulary, model.scales)) == pytest.approx(scales)

    pairs = {
        (sentence, sentence.replace(word, replacement))
        for sentence in ".".join(texts).lower().split(".")
        for group in IDENTITY_GROUPS
        for word in set(group) & set(sentence.split())
        for replacement in set(group) - {word}
    }
    features = dense_features(texts, scales)
    pair_diffs = np.subtract(*(dense_features(side, scales) for side in zip(*pairs)))
    penalty = 2 * len(texts) / len(pairs) * pair_diffs.T @ pair_diffs + 0.3 * np.eye(
        features.shape[1]
    )
    assert len(pairs) == 2 * 7 * len(INSULTS) and pair_diffs.any()

    def predict_proba(matrix, weights):
        return 1 / (1 + np.exp(-matrix @ weights))

    def loss(weights):
        likelihoods = np.abs(1 - labels - predict_proba(features, weights))
        return weights @ penalty @ weights / 2 - np.log(likelihoods).sum()

    newton_weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = predict_proba(features, newton_weights)
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        newton_weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ newton_weights
        )
    assert loss(model.weights) == pytest.approx(loss(newton_weights), rel=1e-3)
    eval_texts = [
        "",
        "a gay neighbour",
        "MORON, moron!",
        f"{random_text(9, 400)} loser",
        *texts[:20],
    ]
    expected = predict_proba(dense_features(eval_texts, scales), newton_weights)
    assert scores(spark, model, eval_texts) == pytest.approx(expected, abs=0.01)


def test_vocabulary_keeps_all_discriminative_terms(spark):
    insults = " ".join(f"{n:03x}" for n in range(3000))
    documents = texts_table(
        spark, [(n, insults if n < 5 else "fine") for n in range(40)]
    )
    labels = create_local_df(spark, [(n, int(n < 5)) for n in range(40)], LABEL_SCHEMA)
    assert train_toxicity_model(documents, labels).vocabulary == insults.split()


def test_drop_toxic_scores_full_text_and_keeps_clean_rows(spark, model):
    clean = [
        (1, None),
        (2, ""),
        (None, "hello"),
        (None, "hello"),
        (3, random_text(1, 200_000)),
    ]
    toxic = [(4, "IDIOT!"), (5, random_text(1, 200_000) + " idiot moron loser")]
    df = with_conflicting_columns(texts_table(spark, clean + toxic), "score")
    assert rows(drop_toxic(df, model)) == sort_rows(
        (*row, "extra", "extra") for row in clean
    )
    assert rows(score_toxicity(texts_table(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels, is_high", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_training_handles_empty_or_single_class_labels(spark, biased, labels, is_high):
    model = train_toxicity_model(
        biased[0], create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert all(
        0 < s < 1 and (s > 0.5) == is_high
        for s in scores(spark, model, ["idiot", None])
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = rows(queries.toxicity_scores(spark, medium_dir))
    for doc_id, held_out, score, predicted in scored:
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            score >= 0.5,
        )
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    eval_pairs = [
        (true_labels[row[0]], row[3])
        for row in scored
        if row[1] and row[0] in true_labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) > 0.7

    table(spark, medium_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    train_labels_df = table(spark, medium_dir, "labels").filter(~is_held_out())
    train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rescored = rows(queries.toxicity_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scored])
