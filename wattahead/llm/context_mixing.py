"""Score texts with online logistic context mixing, as used in data compression (Mahoney, 2005).

Text is predicted bit by bit. Each predictor hashes the last few bytes and the current byte's
preceding bits to look up counts of the zeros and ones that followed that context in training. A
shared mixer computes a weighted sum of their log-odds, with weights selected by a gate based on the
predictors' observation counts. An adaptive probability map (APM) calibrates the result. A final
per-text mixer is updated online during scoring. Every bit is predicted before it is used for an
update, so the score is a valid code length.

Training aggregates the corpus into byte n-gram counts, which are sufficient statistics for the
predictors and the shared mixer. All training text is used. The counter table grows with the number
of distinct n-grams, up to a limit that keeps it small enough to broadcast.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.llm.batches import (
    bounds,
    map_texts,
    number,
    iter_slices,
    apply_text_udf,
    to_utf8_buffers,
)
from wattahead.llm.columns import with_struct_fields
from wattahead.llm.tables import text_or_empty
from wattahead.session import materialize

log = logging.getLogger(__name__)

# This byte never occurs in UTF-8, so it is safe as start padding and as the end-of-text marker.
BOUNDARY = 0xFF

# Quantization levels for storing a count in one byte: exact up to 32, and within 7% above that.
_COUNT_LEVELS = np.append(np.arange(32), np.geomspace(32, 2**47, 224)).astype(
    np.float32
)
_MIN_TABLE_BITS = 16
_PRIOR = np.float32(0.05)
_EVIDENCE_EDGES = (0.5, 2.5, 8.5, 32.5, 256.5)
_CALIBRATION_BINS = 49
_MAX_STEP = 0.1
_MAX_LOG_ODDS = 15
_ODDS_UNIT = np.float32(1 / 256)
_BIT_POSITIONS = np.arange(8)[:, None]
_CHUNK_BITS = 15
_BATCHES_PER_AGGREGATION = 4
_NGRAM_BATCH_SIZE = 2000
_MAX_BUFFERED_NGRAMS = 1_000_000


@dataclass(frozen=True)
class MixingConfig:
    """Hyperparameters for the context mixing model.

    ``orders`` are the predictors' context lengths, ascending and at most 7 bytes. The predictors
    share a hash table of ``2 ** table_bits`` two-byte counters. By default it has at least one
    counter per bit of each distinct n-gram, capped at ``2 ** max_table_bits``. Beyond the cap, all
    n-grams are still counted, but hash collisions increase.

    The shared mixer trains on shards of about ``shard_grams`` n-grams with learning rate
    ``shared_rate``. The per-text mixer is updated every ``step_bytes`` bytes with learning rate
    ``text_rate``; a rate of 0 disables per-text adaptation.
    """

    orders: tuple[int, ...] = (1, 2, 3, 5)
    table_bits: int | None = None
    max_table_bits: int = 26
    shard_grams: int = 250_000
    shared_rate: float = 0.05
    text_rate: float = 0.002
    step_bytes: int = 128

    def __post_init__(self):
        if not self.orders or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("orders must ascend and lie from 0 to 7")


class MixingModel(NamedTuple):
    """A fitted model: encoded per-counter predictions, mixer weights by gate and APM corrections."""

    mixing: MixingConfig
    opinions: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray


def fit_mixing(
    docs_df: DataFrame, mixing: MixingConfig = MixingConfig()
) -> MixingModel:
    """Fit the model on the full corpus. The result is independent of partitioning.

    Null texts are treated as empty, and duplicate texts are counted each time. An empty corpus
    produces a model that assigns probability 0.5 to every bit.
    """
    ngrams_df = materialize(count_ngrams(docs_df, mixing))
    ngram_count = ngrams_df.count()
    mixing = replace(
        mixing, table_bits=mixing.table_bits or _table_bits(ngram_count, mixing)
    )
    counters = _build_counters(ngrams_df, mixing)
    mixer_params = _train_mixer(
        ngrams_df, ngram_count // mixing.shard_grams + 1, counters, mixing
    )
    counter_states = np.arange(1 << 16, dtype=np.uint16).view(np.uint8).reshape(-1, 2)
    predictions = _encode_predictions(_COUNT_LEVELS[counter_states])[
        counters.view(np.uint16).ravel()
    ]
    return MixingModel(mixing, predictions, *mixer_params)


def score_mixing(docs_df: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``score`` (log10 probability of the text and its end marker) and ``bits_per_byte``.

    The end marker counts as a byte, so null and empty texts are also scored. Per-text mixer state
    is never shared between texts.
    """
    mixing = model.mixing
    broadcast_params = docs_df.sparkSession.sparkContext.broadcast(tuple(model[1:]))

    def score_batch(texts: pa.Array) -> dict:
        ngrams, offsets = _extract_ngrams(texts, mixing)
        codes, distinct_ngrams = number(ngrams)
        nats = _code_lengths(
            _true_bit_log_odds(distinct_ngrams, *broadcast_params.value, mixing),
            codes,
            offsets,
            mixing,
        )
        return {
            "score": -nats / math.log(10),
            "bits_per_byte": nats / math.log(2) / np.diff(offsets),
        }

    return with_struct_fields(
        docs_df, apply_text_udf(score_batch, "score double, bits_per_byte double")
    )


def count_ngrams(docs_df: DataFrame, mixing: MixingConfig) -> DataFrame:
    """Count n-grams. ``gram`` packs a byte in the lowest 8 bits and its longest context above."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ngrams, _ = _extract_ngrams(batch["text"][row_slice], mixing)
                slice_counts = np.unique(ngrams.view(np.int64), return_counts=True)
                buffer.append(pa.table(slice_counts, ["gram", "count"]))
                if sum(map(len, buffer)) > _MAX_BUFFERED_NGRAMS:
                    yield from _sum_counts_by_key(
                        pa.concat_tables(buffer), "gram"
                    ).to_batches()
                    buffer = []
        yield from (
            _sum_counts_by_key(pa.concat_tables(buffer), "gram").to_batches()
            if buffer
            else ()
        )

    partial_counts_df = map_texts(
        docs_df.select(text_or_empty().alias("text")),
        count_partition,
        "gram long, count long",
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))


def _sum_counts_by_key(counts: pa.Table, key: str) -> pa.Table:
    grouped = counts.group_by(key, use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns([key, "count"])


def _table_bits(ngram_count: int, mixing: MixingConfig) -> int:
    required_bits = max((8 * ngram_count).bit_length(), _MIN_TABLE_BITS)
    if required_bits > mixing.max_table_bits:
        log.warning(
            "%d n-grams crowd the counters; max_table_bits=%d suits them",
            ngram_count,
            required_bits,
        )
    return min(required_bits, mixing.max_table_bits)


def _extract_ngrams(
    texts: pa.Array, mixing: MixingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end-of-text marker, and each text's offsets into them."""
    data, offsets = to_utf8_buffers(texts)
    padded = np.insert(data, np.repeat(offsets, 8), BOUNDARY)
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    is_ngram = padded[7:] != BOUNDARY
    is_ngram[offsets[1:] + 8 * np.arange(len(texts)) + 1] = True
    ngrams = windows[is_ngram].astype(np.uint64) & np.uint64(
        256 ** (mixing.orders[-1] + 1) - 1
    )
    return ngrams, offsets + np.arange(len(offsets))


def _counter_indices(
    ngrams: np.ndarray, mixing: MixingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counter index per predictor, bit and n-gram, and the target bits (MSB first).

    The four bits of a nibble use neighbouring counters, so together they cost one cache miss.
    """
    target_byte = (ngrams & np.uint64(0xFF)).astype(np.intp)
    bit_prefixes = (
        np.stack([target_byte >> 4 | 16, target_byte & 15 | 16])[:, None]
        >> np.arange(4, 0, -1)[:, None]
    )
    nibble_context = np.stack([0 * target_byte, target_byte >> 4 | 16]).astype(
        np.uint64
    )
    orders = np.array(mixing.orders, np.uint64)[:, None, None]
    context = ngrams >> 8 & 256**orders - 1
    hashes = (context << 8 | orders << 5 | nibble_context) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = (hashes ^ hashes >> 29) * np.uint64(0xBF58476D1CE4E5B9)
    slots = (hashes >> 64 - mixing.table_bits).astype(np.intp)[
        :, :, None
    ] ^ bit_prefixes
    return (
        slots.reshape(len(mixing.orders), 8, -1),
        target_byte >> 7 - _BIT_POSITIONS & 1,
    )


def _encode_predictions(bit_counts: np.ndarray) -> np.ndarray:
    """Encode counts of zeros and ones as int16: 13 bits of log-odds, then a 3-bit evidence level."""
    zeros = bit_counts[..., 0]
    ones = bit_counts[..., 1]
    log_odds = np.log((ones + _PRIOR) / (zeros + _PRIOR)).clip(
        -_MAX_LOG_ODDS, _MAX_LOG_ODDS
    )
    evidence = sum((zeros + ones > edge).view(np.int8) for edge in _EVIDENCE_EDGES)
    return np.rint(log_odds / _ODDS_UNIT).astype(np.int16) << 3 | evidence


def _mix(predictions: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the predictors' log-odds, gate indices, weighted log-odds and APM indices.

    The gate is determined by the bit position and the evidence levels of the two longest contexts.
    """
    log_odds = (predictions >> 3) * _ODDS_UNIT
    evidence = predictions[-2:] & 7
    gate = (
        evidence[0] * (len(_EVIDENCE_EDGES) + 1) + evidence[-1]
    ) * 8 + _BIT_POSITIONS
    weighted_log_odds = weights.take(gate, axis=1) * log_odds
    apm_bin = np.clip(
        2 * weighted_log_odds.sum(axis=0) + _CALIBRATION_BINS / 2,
        0,
        _CALIBRATION_BINS - 1,
    ).astype(np.int16)
    return log_odds, gate, weighted_log_odds, apm_bin * 8 + _BIT_POSITIONS


def _build_counters(ngrams_df: DataFrame, mixing: MixingConfig) -> np.ndarray:
    """Aggregate n-gram counts into per-bit counters, quantized as indices into ``_COUNT_LEVELS``.

    Tasks emit sparse partial counts that are merged one chunk at a time, so no task holds the full
    table. Sums stay exact until they are quantized once for storage.
    """
    n_cells = 2 << mixing.table_bits
    width = min(n_cells, 1 << _CHUNK_BITS)
    schema = "chunk long, cells array<short>, counts array<long>"
    # N-grams with the same context suffix share most counters, so sort to aggregate them together.
    sorted_df = ngrams_df.sortWithinPartitions(F.col("gram").bitwiseAND(0xFFFFFF00))
    partial_counts_df = map_texts(
        sorted_df, partial(_emit_partial_counts, mixing, width), schema
    )
    by_chunk_df = partial_counts_df.repartition("chunk").sortWithinPartitions("chunk")
    merged_chunks = map_texts(
        by_chunk_df, partial(_merge_partial_counts, width), "chunk long, codes binary"
    ).toArrow()
    counters = np.zeros((n_cells // width, width), np.uint8)
    for chunk_id, codes in zip(
        merged_chunks["chunk"].to_pylist(), merged_chunks["codes"]
    ):
        counters[chunk_id] = np.frombuffer(codes.as_buffer(), np.uint8)
    return counters.reshape(-1, 2)


def _emit_partial_counts(
    mixing: MixingConfig, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ngram_table in map(
        pa.Table.from_batches, batched(batches, _BATCHES_PER_AGGREGATION)
    ):
        slots, bits = _counter_indices(
            ngram_table["gram"].to_numpy().view(np.uint64), mixing
        )
        counts = np.broadcast_to(ngram_table["count"].to_numpy(), slots.shape)
        increments = pa.table(
            {"cell": (2 * slots + bits).ravel(), "count": counts.ravel()}
        )
        sums = _sum_counts_by_key(increments, "cell").sort_by("cell")
        chunk_ids, cell_offsets = np.divmod(sums["cell"].to_numpy(), width)
        distinct_chunk_ids, sizes = np.unique(chunk_ids, return_counts=True)
        columns = {
            "cells": cell_offsets.astype(np.int16),
            "counts": sums["count"].to_numpy(),
        }
        columns = {
            name: pa.ListArray.from_arrays(bounds(sizes), values)
            for name, values in columns.items()
        }
        yield pa.record_batch({"chunk": distinct_chunk_ids} | columns)


def _merge_partial_counts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
    for chunk_id, partial_counts in groupby(rows, lambda row: row[0].as_py()):
        sums = np.zeros(width, np.int64)
        for _, cell_offsets, counts in partial_counts:
            sums[cell_offsets.values.to_numpy()] += counts.values.to_numpy()
        codes = np.searchsorted(
            (_COUNT_LEVELS[:-1] + _COUNT_LEVELS[1:]) / 2, sums
        ).astype(np.uint8)
        yield pa.record_batch({"chunk": [chunk_id], "codes": [codes.tobytes()]})


def _train_mixer(
    ngrams_df: DataFrame, n_shards: int, counters: np.ndarray, mixing: MixingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train weights and APM corrections online per shard and return their usage-weighted averages.

    Each bit's own occurrence is subtracted from the counts first (leave-one-out). Otherwise, target
    leakage would make long contexts look like perfect predictors.
    """
    broadcast_counters = ngrams_df.sparkSession.sparkContext.broadcast(counters)
    n_predictors = len(mixing.orders)
    n_gates = (len(_EVIDENCE_EDGES) + 1) ** 2 * 8
    initial_params = np.append(
        np.full(n_predictors * n_gates, 1 / n_predictors),
        np.zeros(_CALIBRATION_BINS * 8),
    )

    def split_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[: n_predictors * n_gates].reshape(n_predictors, -1),
            params[n_predictors * n_gates :],
        )

    def train_shard(shard: pa.Table) -> pa.Table:
        params = initial_params.astype(np.float32)
        grad_sq_sum = np.ones(len(initial_params))
        usage_counts = np.zeros(len(initial_params))
        weights, corrections = split_params(params)
        for batch in (
            shard.sort_by("draw").combine_chunks().to_batches(_NGRAM_BATCH_SIZE // 4)
        ):
            slots, bits = _counter_indices(
                batch["gram"].to_numpy().view(np.uint64), mixing
            )
            bit_counts = (
                _COUNT_LEVELS[broadcast_counters.value.take(slots, axis=0)]
                - np.eye(2, dtype=np.float32)[bits]
            )
            log_odds, gate, weighted_log_odds, apm_index = _mix(
                _encode_predictions(bit_counts), weights
            )
            mixed_log_odds = weighted_log_odds.sum(axis=0)
            counts = batch["count"].to_numpy()
            # The mixer and the APM are each updated from their own prediction error.
            bit_grads = [
                *(log_odds * (bits - _sigmoid(mixed_log_odds))),
                bits - _sigmoid(mixed_log_odds + corrections[apm_index]),
            ]
            param_indices = np.stack([gate] * n_predictors + [apm_index])
            param_indices = (
                param_indices + n_gates * np.arange(n_predictors + 1)[:, None, None]
            ).ravel()
            grad = np.bincount(
                param_indices, (np.stack(bit_grads) * counts).ravel(), len(params)
            )
            grad_sq_sum += grad**2
            params += mixing.shared_rate * grad / np.sqrt(grad_sq_sum)
            usage_counts += np.bincount(
                param_indices, np.tile(counts, 8 * (n_predictors + 1)), len(params)
            )
        return pa.table(
            {
                "place": np.arange(len(params)),
                "sum": params * usage_counts,
                "uses": usage_counts,
            }
        )

    hashed_df = ngrams_df.withColumn("draw", F.xxhash64("gram"))
    sharded_df = hashed_df.withColumn("shard", F.pmod("draw", n_shards)).repartition(
        n_shards, "shard"
    )
    shard_params_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place long, sum double, uses double"
    )
    param_means = (
        shard_params_df.filter("uses > 0")
        .groupBy("place")
        .agg(F.sum("sum") / F.sum("uses"))
        .collect()
    )
    params = initial_params.astype(np.float32)
    for param_index, mean in param_means:
        params[param_index] = mean
    broadcast_counters.destroy()
    return split_params(params)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _true_bit_log_odds(
    ngrams: np.ndarray,
    predictions: np.ndarray,
    weights: np.ndarray,
    corrections: np.ndarray,
    mixing: MixingConfig,
) -> np.ndarray:
    """Return the log-odds each predictor and the APM contribute to the true bit, per n-gram and bit.

    An extra final row of zeros is used for padding.
    """
    true_log_odds = np.zeros((len(ngrams) + 1, 8, len(mixing.orders) + 1), np.float32)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        slots, bits = _counter_indices(
            ngrams[start : start + _NGRAM_BATCH_SIZE], mixing
        )
        _, _, weighted_log_odds, apm_index = _mix(predictions.take(slots), weights)
        log_odds = np.concatenate(
            [weighted_log_odds, corrections.take(apm_index)[None]]
        )
        true_log_odds[start : start + bits.shape[1]] = (
            log_odds * (2 * bits.astype(np.float32) - 1)
        ).T
    return true_log_odds


def _code_lengths(
    true_log_odds: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    mixing: MixingConfig,
) -> np.ndarray:
    """Return each text's code length in nats, updating the per-text mixers in lockstep."""
    padding = -np.diff(offsets) % mixing.step_bytes
    step_codes = np.insert(codes, np.repeat(offsets[1:], padding), -1).reshape(
        -1, mixing.step_bytes
    )
    n_steps = (np.diff(offsets) + padding) // mixing.step_bytes
    step_offsets = bounds(n_steps)
    active_indices = np.arange(len(n_steps))
    # Padding bits have probability 0.5 and zero gradient, so their cost can be subtracted up front.
    nats = -8 * math.log(2) * padding
    text_weights = np.ones((len(n_steps), true_log_odds.shape[2], 1), np.float32)
    batch_size = max(1, 2 * _NGRAM_BATCH_SIZE // mixing.step_bytes)
    for step in range(n_steps.max()):
        active_indices = active_indices[n_steps[active_indices] > step]
        for start in range(0, len(active_indices), batch_size):
            text_indices = active_indices[start : start + batch_size]
            inputs = true_log_odds.take(
                step_codes[step_offsets[text_indices] + step], axis=0
            )
            inputs = inputs.reshape(len(text_indices), -1, true_log_odds.shape[2])
            error_odds = np.exp(
                (inputs @ -text_weights[text_indices]).clip(
                    -_MAX_LOG_ODDS, _MAX_LOG_ODDS
                )
            )
            inverse_prob = 1 + error_odds
            nats[text_indices] += np.log(inverse_prob).sum(axis=(1, 2))
            grad = inputs.mT @ (error_odds / inverse_prob)
            text_weights[text_indices] += (mixing.text_rate * grad).clip(
                -_MAX_STEP, _MAX_STEP
            )
    return nats
