"""Identify a text's language by selecting the character model with the lowest cross-entropy.

Spark counts the n-grams of all labelled texts. To calibrate rejection, 10% of the texts are held
out and scored by models trained on the rest. A logistic curve per model then separates texts in
its language from other texts, using the other languages and reversed texts as negative examples.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from fleetgen.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    range_sums,
    ship_with_package,
    iter_text_slices,
)
from fleetgen.llm.kneser_ney import CharacterModel, character_ngrams
from fleetgen.llm.tables import (
    most_frequent,
    materialize,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
CALIBRATION_ONE_IN = 10
MAX_LANGUAGES = 10_000

# Each distinct n-gram is looked up once per slice, so larger slices than usual are more efficient.
_SLICE_BYTES = 1 << 20

# A task buffers this many partial counts before merging and flushing them.
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, with the intercept and slope that map cross-entropy to log-odds."""

    languages: list[str]
    models: list[CharacterModel]
    curves: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each text and model, and a mask of texts with any letter."""
        ngrams, offsets = character_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        unique = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets)
        entropies = np.zeros((len(texts), len(self.models)))
        for i, model in enumerate(self.models):
            surprisal = -np.log2(model.probabilities(unique))
            entropies[:, i] = range_sums(surprisal[inverse], offsets) / np.maximum(
                lengths, 1
            )
        return entropies, lengths > 0


def fit_language_id_models(
    labelled: DataFrame, max_grams: int = 2_000_000
) -> LanguageModels:
    """Fit one model per language on the ``text`` of every row with a non-null ``lang``.

    Texts are not truncated. ``max_grams`` caps the total size of the models, which are sent to
    every task: the budget is split evenly and each language keeps its most frequent n-grams.
    """
    texts = labelled.where(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        (pmod(xxhash64("text"), lit(CALIBRATION_ONE_IN)) == 0).alias("calibrates"),
        _valid_text().alias("text"),
    )
    partial_counts = texts.mapInArrow(
        ship_with_package(_count_ngrams),
        "lang string, calibrates boolean, gram long, count long",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count"),
            expr("sum(IF(calibrates, 0, count)) AS trial_count"),
        )
    )
    n_languages = counts.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has {n_languages} values, too many to be languages."
        )
    top_k = max_grams // max(n_languages, 1)
    top_ngrams = (
        most_frequent(counts, "gram", top_k, per=col("lang")).toArrow().to_pandas()
    )
    curves = _calibrate(
        texts.where("calibrates"), _build_models(top_ngrams, "trial_count", {})
    )
    return _build_models(top_ngrams, "count", curves)


def identify_language(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected``, based only on ``text``.

    ``score`` is the calibrated probability that the text is in ``lang_pred`` rather than another
    language, assuming equal priors. Texts below ``min_score`` are rejected. A language with too few
    texts to calibrate scores 0.5. Ties go to the language that sorts first.

    Texts that are null or have no letters are labelled ``und``, score 0 and are rejected. If no
    language was fitted, other texts are also ``und`` but not rejected. Long texts are not
    truncated. All rows are preserved, including duplicates and null ids, and empty input gives
    empty output. Other columns pass through unless replaced by an output column of the same name.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        entropies, has_letter = models.cross_entropies(texts)
        candidates = np.column_stack([entropies, np.where(has_letter, np.inf, -1)])
        best_idx = candidates.argmin(axis=1)
        is_known = best_idx < len(models.languages)
        min_entropy = np.where(is_known, candidates.min(axis=1), 0)
        intercept, slope = np.vstack([models.curves, [0, 0]])[best_idx].T
        score = is_known * _logistic(intercept + slope * min_entropy)
        columns = {
            "lang_pred": pa.array([*models.languages, UNDETERMINED]).take(best_idx),
            "cross_entropy": pa.array(min_entropy, mask=~is_known),
            "score": pa.array(score),
            "rejected": pa.array(~has_letter | (is_known & (score < min_score))),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    schema = "lang_pred string, cross_entropy double, score double, rejected boolean"
    return with_struct_fields(
        docs, apply_text_udf(predict_batch, schema, _valid_text(), _SLICE_BYTES)
    )


def drop_rejected(docs: DataFrame, models: LanguageModels, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_language`` does not reject, unchanged."""
    scored = identify_language(
        docs.select(struct("*").alias("doc"), "text"), models, **options
    )
    return scored.where("NOT rejected").select("doc.*")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts, n_buffered = defaultdict(list), 0
    for batch in batches:
        labels = batch.select(["lang", "calibrates"]).to_pandas()
        for label, row_indices in labels.groupby(
            ["lang", "calibrates"]
        ).indices.items():
            texts = batch["text"].take(row_indices)
            for chunk in iter_text_slices(texts):
                partial_counts[label].append(
                    pc.value_counts(character_ngrams(texts[chunk])[0])
                )
                n_buffered += len(partial_counts[label][-1])
        if n_buffered > _MAX_BUFFERED_COUNTS:
            yield from starmap(_merge_ngram_counts, partial_counts.items())
            partial_counts, n_buffered = defaultdict(list), 0
    yield from starmap(_merge_ngram_counts, partial_counts.items())


def _merge_ngram_counts(
    label: tuple[str, bool], tallies: list[pa.StructArray]
) -> pa.RecordBatch:
    lang, is_holdout = label
    ngrams, counts = pa.concat_arrays(tallies).flatten()
    encoded = ngrams.dictionary_encode()
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(encoded.dictionary)),
            "calibrates": pa.repeat(bool(is_holdout), len(encoded.dictionary)),
            "gram": encoded.dictionary.view(pa.int64()),
            "count": np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
                np.int64
            ),
        }
    )


def _build_models(
    counts: pd.DataFrame, count_col: str, curves: dict[str, np.ndarray]
) -> LanguageModels:
    by_language = dict(list(counts[counts[count_col] > 0].groupby("lang")))
    return LanguageModels(
        list(by_language),
        [
            CharacterModel(
                group["gram"].to_numpy().view(np.uint64), group[count_col].to_numpy()
            )
            for group in by_language.values()
        ],
        np.array([curves.get(lang, (0.0, 0.0)) for lang in by_language]).reshape(-1, 2),
    )


def _calibrate(holdout: DataFrame, models: LanguageModels) -> dict[str, np.ndarray]:
    """Fit each language's calibration curve from a histogram of held-out cross-entropies."""
    if not models.languages:
        return {}

    def score_batch(texts: pa.Array) -> pa.Array:
        entropies, has_letter = models.cross_entropies(texts)
        offsets = lengths_to_offsets(has_letter * len(models.languages)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, entropies[has_letter].ravel())

    augmented = holdout.selectExpr(
        "stack(2, lang, text, NULL, reverse(text)) AS (lang, text)"
    )
    entropies = apply_text_udf(score_batch, "array<double>", col("text"), _SLICE_BYTES)
    model_lang = lit(models.languages)[col("number")]
    histogram = (
        augmented.select("lang", posexplode(entropies).alias("number", "bits"))
        .groupBy(
            model_lang.alias("model"),
            model_lang.eqNullSafe(col("lang")).alias("is_own"),
            F.round("bits", 1).alias("bits"),
        )
        .count()
    )
    bins = histogram.toArrow().to_pandas().sort_values(["is_own", "bits"])
    return {
        lang: fit_platt_scaling(
            group["bits"].to_numpy(),
            group["is_own"].to_numpy(),
            group["count"].to_numpy(),
        )
        for lang, group in bins.groupby("model")
        if group["is_own"].any()
    }


def fit_platt_scaling(
    entropies: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling with balanced class weights, using Newton's method with step halving.

    The targets are smoothed, so the coefficients stay finite under perfect class separation.
    """
    class_size = np.where(
        is_positive, counts[is_positive].sum(), counts[~is_positive].sum()
    )
    weights = counts / class_size
    smoothing = 1 / (class_size + 2)
    targets = np.where(is_positive, 1 - smoothing, smoothing)
    design = np.column_stack([np.ones(len(entropies)), entropies])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(design @ coefs)
        hessian = design.T * (weights * fitted * (1 - fitted)) @ design + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (weights * (targets - fitted)))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return coefs if coefs[1] < 0 else np.zeros(2)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
