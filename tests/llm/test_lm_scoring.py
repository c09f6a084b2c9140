"""Tests for the log-bilinear language model and text scoring."""

from dataclasses import replace

import numpy as np
import pytest

from fleetgen.llm.lm_scoring import fit_language_model, score_texts
from fleetgen.llm.log_bilinear import NOISE_TOKENS, LogBilinear
from tests.llm import plain
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)

SMALL_MODEL_OPTIONS = {
    "network_words": 40,
    "lexicon_words": 100,
    "shard_tokens": 20_000,
}


def generate_sentences(generator: TextGenerator, n_sentences: int) -> str:
    """Generate sentences with a fixed word order, each ending in a word from a large vocabulary."""
    slots = ["The a one".split(), "cat dog owl".split(), "sees hears likes".split()]
    return " ".join(
        " ".join([*map(generator.random.choice, slots), generator.text(1)])
        for _ in range(n_sentences)
    )


@pytest.fixture(scope="module")
def training() -> list[str]:
    generator = TextGenerator()
    return [generate_sentences(generator, 50) for _ in range(400)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, training), **SMALL_MODEL_OPTIONS)


@pytest.fixture
def network() -> LogBilinear:
    untrained = LogBilinear.untrained(np.arange(1.0, 8), n_context=2, n_dimensions=3)
    random_parameters = np.random.default_rng(0).normal(size=untrained.parameters.shape)
    return replace(untrained, parameters=random_parameters)


def test_contexts_respect_document_boundaries(network):
    contexts = network.contexts(np.array([1, 2, 3, 4, 5, 6]), np.array([0, 3, 4, 6]))
    assert contexts.tolist() == [[7, 7], [1, 7], [2, 1], [7, 7], [7, 7], [5, 7]]


def test_network_probabilities_sum_to_one_for_each_context(network):
    contexts = np.repeat([[7, 7], [0, 3], [6, 6]], 7, axis=0)
    probabilities = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(7), 3))
    )
    assert probabilities.reshape(3, 7).sum(axis=1) == pytest.approx([1, 1, 1])


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 8, (32, 2))
    tokens = rng.integers(0, 7, 32)

    def objective(parameters: np.ndarray) -> float:
        perturbed = replace(network, parameters=parameters)
        scores = (
            perturbed.inputs[contexts].reshape(32, -1)
            @ perturbed.mixers
            @ perturbed.outputs[tokens].T
        )
        data_prob = np.exp(scores) / (np.exp(scores) + NOISE_TOKENS)
        return np.log(np.where(np.eye(32), data_prob, 1 - data_prob)).sum()

    for step in 1e-5 * rng.normal(size=(5, *network.parameters.shape)):
        delta = (
            objective(network.parameters + step) - objective(network.parameters - step)
        ) / 2
        assert np.sum(network.gradient(contexts, tokens) * step) == pytest.approx(
            delta, rel=1e-3
        )


def test_base_scores_include_counts_of_words_outside_lexicon(
    spark, training, model, as_if_huge
):
    texts = [
        *training[:20],
        generate_sentences(TextGenerator(1), 200),
        "THE\tCat\x0bunheard É",
        "é" * 50,
    ]
    rows = collect_sorted_by_id(score_texts(documents(spark, texts), model))
    expected = plain.compute_unigram_scores(training, texts)
    assert model.lexicon.hashes.size <= 100 < model.n_distinct
    assert [
        (r.n_tokens, r.n_known, pytest.approx(r.base_score, rel=1e-12)) for r in rows
    ] == expected


def test_model_learns_word_order(spark, model):
    generator = TextGenerator(1)
    unseen_text = generate_sentences(generator, 200)
    shuffled_text = " ".join(generator.random.sample(unseen_text.split(), 800))
    fluent, shuffled = collect_sorted_by_id(
        score_texts(documents(spark, [unseen_text, shuffled_text]), model)
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < fluent.score - 0.4 * fluent.n_tokens


def test_vocabulary_and_unknown_token_probabilities_sum_to_one(spark, training):
    docs = documents(spark, training[:20])
    unigram_model = fit_language_model(docs, learning_rates=(), **SMALL_MODEL_OPTIONS)
    texts = [
        "",
        "unheard",
        *{word for text in training[:20] for word in plain.tokenize_lowercase(text)},
    ]
    eos_prob, *word_probs = [
        10**row.score
        for row in collect_sorted_by_id(
            score_texts(documents(spark, texts), unigram_model)
        )
    ]
    assert eos_prob + sum(word_probs) / eos_prob == pytest.approx(1, rel=1e-5)


def test_model_is_independent_of_partitioning(spark, training, model, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    refit_model = fit_language_model(
        documents(spark, training[::-1]).repartition(5), **SMALL_MODEL_OPTIONS
    )
    assert np.array_equal(refit_model.network.parameters, model.network.parameters)


def test_fits_and_scores_edge_case_rows(spark):
    texts = [None, "", "a b " * 150_000, "a", "a", "b c"]
    ids = [0, 1, 2, 3, 3, None]
    docs = with_extra_columns(
        documents(spark, texts, ids), "score row token count record"
    )
    rows = collect_sorted_by_id(score_texts(docs, fit_language_model(docs)))
    expected = plain.compute_unigram_scores(texts, texts)
    assert [
        (row.n_tokens, row.n_known, pytest.approx(row.base_score)) for row in rows
    ] == expected
    assert [row.doc_id for row in rows] == ids and all(
        -1e6 < row.score < 0 for row in rows
    )


def test_empty_model_returns_zero_log_probability(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, ["a b"]), model).collect() == [(0, 3, 0, 0, 0)]
