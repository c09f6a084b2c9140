"""Score texts by their probability under a log-bilinear language model trained on the corpus.

Each text is tokenised into words plus an end-of-sequence (EOS) token, identified by 64-bit hashes.
The network predicts a shortlist of the most frequent tokens and one class for all the rest, whose
probability is distributed by corpus counts (Schwenk, 2007). For any context, the probabilities of
all training tokens and a single unknown token therefore sum to 1.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from fleetgen.frames import repartition_by_keys
from fleetgen.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    apply_text_udf,
    range_sums,
    ship_with_package,
    iter_text_slices,
)
from fleetgen.llm.hashing import SortedHashIndex, word_hashes
from fleetgen.llm.log_bilinear import LogBilinear
from fleetgen.llm.tables import (
    most_frequent,
    materialize,
    text_or_empty,
    with_struct_fields,
)

EOS_TOKEN = 0

# Tokens per counting batch and bytes per scoring slice. Each context is normalised once per slice.
_COUNT_TOKENS, _SCORE_BYTES = 1 << 22, 1 << 23

# Parameters are quantised to this step before averaging, so summation order cannot affect the mean.
_RESOLUTION = 2.0**-12


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens with their counts and ids. The last entry covers out-of-vocabulary tokens."""

    hashes: SortedHashIndex
    counts: np.ndarray
    numbers: np.ndarray

    @property
    def rare(self) -> int:
        """The id shared by all tokens outside the network's shortlist."""
        return int(self.numbers[-1])


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` holds every training token and stays distributed; the rest is of bounded size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    network_words: int = 2048,
    n_context: int = 2,
    n_dimensions: int = 16,
    learning_rates: Iterable[float] = (0.2, 0.05),
    shard_tokens: int = 1_000_000,
    lexicon_words: int = 500_000,
) -> LanguageModel:
    """Count the tokens of all texts, and train the network for one epoch on the deduplicated texts.

    The epoch has one round per learning rate. In each round, tasks start from the same parameters
    and train on shards of about ``shard_tokens`` tokens, and the results are averaged. Shards are
    assigned by content hash, so the model does not depend on how the input is partitioned.

    ``lexicon_words`` caps the vocabulary sent to each task. Counts for other words are joined in.
    """
    if not 0 <= network_words < 2**16 - 1:
        raise ValueError("network_words must lie between 0 and 65534.")
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        ship_with_package(_count_tokens), "token long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.selectExpr(
        "zeroifnull(sum(count))", "count(*)"
    ).first()
    top_tokens = most_frequent(counts, "token", lexicon_words, per=lit("all")).toArrow()
    vocab = _build_vocabulary(top_tokens, network_words)

    shortlist_counts = np.bincount(vocab.numbers, vocab.counts)[:-1]
    class_counts = np.append(shortlist_counts, n_tokens - shortlist_counts.sum() + 1)
    network = LogBilinear.untrained(class_counts, n_context, n_dimensions)

    def encode(texts: pa.Array) -> pa.Array:
        hashes, offsets = token_hashes(texts)
        return to_binary_array(vocab.numbers[vocab.hashes.find(hashes)], offsets)

    encoded = texts.select(
        apply_text_udf(encode, "binary", col("text")).alias("tokens")
    ).distinct()
    encoded = materialize(encoded.withColumn("lot", xxhash64("tokens")))
    rates = list(learning_rates)
    for i, rate in enumerate(rates):
        n_shards = len(rates) * max(1, math.ceil(n_tokens / shard_tokens / len(rates)))
        sharded = encoded.withColumn("shard", pmod("lot", lit(n_shards)))
        network = _train_round(
            sharded.filter(col("shard") % len(rates) == i), network, rate
        )
    return LanguageModel(counts, n_tokens, n_distinct, vocab, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a unigram
    model with add-one smoothing, and ``n_known`` counts the tokens seen in training.

    A null or empty text is scored as a single EOS token. Long texts are not truncated. Duplicate
    rows and null ids are preserved, empty input gives empty output, and other columns are ignored.
    A model fitted on an empty corpus has only the unknown token, so both scores are 0.
    """
    vocab, network = model.lexicon, model.network

    def score_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = token_hashes(texts)
        vocab_idx = vocab.hashes.find(hashes)
        tokens = vocab.numbers[vocab_idx]
        log_counts = np.log10(vocab.counts + 1)[vocab_idx]
        log_probs = network.log_probabilities(network.contexts(tokens, offsets), tokens)
        oov_idx = np.flatnonzero(vocab_idx == vocab.hashes.size)
        columns = {
            "n_tokens": np.diff(offsets),
            "log_counts": range_sums(log_counts, offsets),
            "rare_log_counts": range_sums(log_counts * (tokens == vocab.rare), offsets),
            "n_rare": range_sums(tokens == vocab.rare, offsets),
            "by_network": range_sums(log_probs, offsets) / math.log(10),
            "unlisted": pa.ListArray.from_arrays(
                np.searchsorted(oov_idx, offsets).astype(np.int32),
                hashes[oov_idx].view(np.int64),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    schema = (
        "n_tokens long, log_counts double, rare_log_counts double, n_rare double,"
        " by_network double, unlisted array<long>"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sums = with_struct_fields(
        texts, apply_text_udf(score_batch, schema, col("text"), _SCORE_BYTES)
    )
    sums = materialize(
        sums.drop("text").withColumn("row", monotonically_increasing_id())
    )
    oov_sums = (
        sums.select("row", explode("unlisted").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_joined"), F.sum(log10(col("count") + 1)).alias("joined")
        )
    )
    total = model.n_tokens + model.n_distinct + 1
    rare_total = total - int(np.sum(vocab.counts[vocab.numbers != vocab.rare] + 1))
    oov_log_counts = zeroifnull("joined")
    rare_log_prob = (
        col("rare_log_counts") + oov_log_counts - col("n_rare") * math.log10(rare_total)
    )
    vocab_sums = sums.withColumn("n_listed", col("n_tokens") - size("unlisted")).drop(
        "unlisted"
    )
    return vocab_sums.join(oov_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + zeroifnull("n_joined")).alias("n_known"),
        (
            col("log_counts") + oov_log_counts - col("n_tokens") * math.log10(total)
        ).alias("base_score"),
        (col("by_network") + rare_log_prob).alias("score"),
    )


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with an EOS token after each text, and the offsets of the texts."""
    hashes, lengths = [], []
    for chunk in iter_text_slices(texts):
        chunk_hashes, offsets = word_hashes(texts[chunk])
        hashes.append(np.insert(chunk_hashes, offsets[1:], EOS_TOKEN))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        counts = pc.value_counts(pa.chunked_array(buffer, pa.int64()))
        return pa.record_batch(counts.flatten(), names=["token", "count"])

    buffer = []
    for batch in batches:
        buffer.append(token_hashes(batch["text"])[0].view(np.int64))
        if sum(map(len, buffer)) >= _COUNT_TOKENS:
            yield count_buffer(buffer)
            buffer = []
    if buffer:
        yield count_buffer(buffer)


def _build_vocabulary(top_tokens: pa.Table, network_words: int) -> Vocabulary:
    hashes = top_tokens["token"].to_numpy().view(np.uint64)
    hash_order = np.argsort(hashes)
    counts = np.append(top_tokens["count"].to_numpy()[hash_order], 0)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    token_ids = np.minimum(ranks, network_words).astype(np.uint16)
    return Vocabulary(SortedHashIndex(hashes[hash_order]), counts, token_ids)


def _train_round(
    sharded: DataFrame, network: LogBilinear, learning_rate: float
) -> LogBilinear:
    """Train on each shard independently and average the parameters, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = get_bytes_and_offsets(
            shard.sort_by("lot")["tokens"].combine_chunks()
        )
        tokens = data.view(np.uint16)
        trained = network.trained(
            network.contexts(tokens, offsets // 2), tokens, learning_rate
        )
        quantised = np.rint(trained.parameters.ravel() / _RESOLUTION).astype(np.int64)
        weights = np.full(len(quantised), len(tokens))
        return pa.table(
            {"place": np.arange(len(quantised)), "steps": quantised, "weight": weights}
        )

    shards = repartition_by_keys(sharded, ["shard"]).groupBy("shard")
    means = (
        shards.applyInArrow(
            ship_with_package(train_shard), "place long, steps long, weight long"
        )
        .groupBy("place")
        .agg(expr("sum(steps * weight) / sum(weight) AS steps"))
        .toArrow()
    )
    parameters = network.parameters.copy()
    parameters.flat[means["place"].to_numpy()] = means["steps"].to_numpy() * _RESOLUTION
    return replace(network, parameters=parameters)
