"""Tests for character n-gram models and language identification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetgen.llm.kneser_ney import N_SYMBOLS, CharacterModel, character_ngrams
from fleetgen.llm.language_id import (
    drop_rejected,
    fit_platt_scaling,
    fit_language_id_models,
    identify_language,
)
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)

LANGUAGES = ["de", "en", "fr"]


def decode_ngrams(ngrams: np.ndarray) -> list[str]:
    symbols = ngrams.astype("<u8").view("<u2").reshape(-1, 4)
    return ["".join(chr(symbol or ord("_")) for symbol in ngram) for ngram in symbols]


def build_character_model(text: str) -> CharacterModel:
    return CharacterModel(
        *np.unique(character_ngrams(pa.array([text]))[0], return_counts=True)
    )


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / N_SYMBOLS
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    next_counts = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    if not next_counts:
        return backoff_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0) + discount * len(next_counts) * backoff_prob
    ) / sum(next_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    generator = TextGenerator()
    langs = LANGUAGES * 200
    return documents(spark, [generator.text(40, lang) for lang in langs], langs=langs)


@pytest.fixture(scope="module")
def models(labelled):
    return fit_language_id_models(labelled)


def test_ngrams_ignore_case_and_punctuation_and_respect_document_boundaries():
    ngrams, offsets = character_ngrams(pa.array(["Äb, 7c", "", "?!", " d"]))
    assert decode_ngrams(ngrams) == [
        "___ä",
        "__äb",
        "_äb_",
        "äb_c",
        "b_c_",
        "___d",
        "__d_",
    ]
    assert offsets.tolist() == [0, 5, 5, 5, 7]


def test_probabilities_match_reference_kneser_ney():
    train_text = TextGenerator().text(150)
    counts = Counter(decode_ngrams(character_ngrams(pa.array([train_text]))[0]))
    ngrams = character_ngrams(
        pa.array([TextGenerator(1).text(10), TextGenerator(1).text(5, "de")])
    )[0]
    expected = [reference_probability(counts, ngram) for ngram in decode_ngrams(ngrams)]
    assert build_character_model(train_text).probabilities(ngrams) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("context", ["the", "zzh", "яяя"])
def test_next_symbol_probabilities_sum_to_one(context):
    prefix = character_ngrams(pa.array([context]))[0][2] >> np.uint64(16)
    ngrams = prefix | (np.arange(N_SYMBOLS, dtype=np.uint64) << np.uint64(48))
    assert build_character_model(TextGenerator().text(500)).probabilities(
        ngrams
    ).sum() == pytest.approx(1, abs=1e-5)


def test_identifies_unseen_texts_regardless_of_input_label(spark, models):
    generator = TextGenerator(1)
    langs = LANGUAGES * 50
    docs = documents(
        spark, [generator.text(6, lang) for lang in langs], langs=["xx"] * 150
    )
    rows = collect_sorted_by_id(identify_language(docs, models))
    assert [row.lang_pred for row in rows] == langs
    assert (
        not any(row.rejected for row in rows)
        and np.median([row.score for row in rows]) > 0.9
    )


def test_rejects_unknown_languages_and_gibberish(spark, models):
    texts = [
        TextGenerator().text(40, "fi"),
        "совсем другой язык",
        "qxjz vkqw zzkx jqvb",
        TextGenerator(2).text(40),
    ]
    assert [
        row.doc_id for row in drop_rejected(documents(spark, texts), models).collect()
    ] == [3]


def test_small_models_still_distinguish_languages(labelled):
    rows = identify_language(
        labelled, fit_language_id_models(labelled, max_grams=600)
    ).collect()
    assert all(row.lang_pred == row.lang for row in rows)


def test_platt_scaling_recovers_known_coefficients():
    bits = np.tile(np.linspace(0, 8, 81), 2)
    is_positive = np.arange(len(bits)) < 81
    counts = 1e6 * np.exp(-((bits - np.where(is_positive, 3, 5)) ** 2) / 2)
    assert fit_platt_scaling(bits, is_positive, counts) == pytest.approx(
        [8, -2], rel=1e-3
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, models):
    german = TextGenerator().text(30, "de")
    mostly_french = f"{german} {TextGenerator().text(300_000, 'fr')}"
    texts = [None, "", "12 !", mostly_french, german, german]
    ids = [0, 1, 2, 3, None, None]
    docs = with_extra_columns(documents(spark, texts, ids), "score record doc")
    rows = collect_sorted_by_id(identify_language(docs, models))
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "fr", "de", "de"]
    assert [(row.score, row.rejected, row.record) for row in rows[:3]] == [
        (0, True, "mine")
    ] * 3
    assert (
        collect_sorted_by_id(drop_rejected(docs, models))
        == collect_sorted_by_id(docs)[3:]
    )


def test_breaks_ties_alphabetically_and_ignores_null_labels(spark):
    docs = documents(spark, ["abc", "abc", "abc", None], langs=["zz", "aa", None, "mm"])
    models = fit_language_id_models(docs)
    assert models.languages == ["aa", "zz"]
    assert [
        row.lang_pred for row in collect_sorted_by_id(identify_language(docs, models))
    ] == [*["aa"] * 3, "und"]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_models = fit_language_id_models(documents(spark, []))
    assert identify_language(documents(spark, []), empty_models).collect() == []
    rows = collect_sorted_by_id(
        identify_language(documents(spark, ["word", "7"]), empty_models)
    )
    assert [(r.lang_pred, r.score, r.rejected) for r in rows] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
