"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded to a vector
``h``. Gated attention, ``softmax(w . (tanh(V h) * sigmoid(U h)))``, weights the passages, and a
logistic layer scores their weighted mean. A single low-quality passage can therefore determine the
score of a long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.llm.batches import (
    bounds,
    number,
    segment_ids,
    concat_ranges,
    segment_sums,
    iter_slices,
    split_words,
    apply_text_udf,
    to_utf8_buffers,
)
from wattahead.llm.columns import with_struct_fields
from wattahead.llm.rules import SYMBOLS, flag_repeated_words
from wattahead.llm.sampling import fetch_sample, text_keys
from wattahead.llm.tables import quality_labels
from wattahead.llm.top import sample_by_hash
from wattahead.operators.joins import skew_join_summary

# One feature per group: the fraction of a passage's words that contain a character from the group.
_CHARACTER_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    SYMBOLS,
    b"\"'()[]{}",
    b"+-/=@\\^_`~",
)
_LENGTH_EDGES = (2, 4, 7, 11, 20)
_WORD_BUCKETS = 256
_BAGS_PER_STEP = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits: at most ``max_texts`` full texts and ``max_bytes`` total."""

    max_texts: int = 8000
    max_bytes: int = 16 << 20
    passage_words: int = 64
    hidden: int = 32
    attention: int = 16
    steps: int = 600
    rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 42


class QualityModel(NamedTuple):
    """A trained classifier: the maximum passage length in words and the weights by layer name."""

    passage_words: int
    layers: dict[str, np.ndarray]


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on a deterministic sample of the labelled texts.

    Texts are deduplicated and their labels averaged. Null labels and labels without a matching
    document are ignored. If there are no labels, the model accepts every document.
    """
    labelled = skew_join_summary(
        text_keys(docs, "doc_id"), quality_labels(labels), ["doc_id"]
    )
    deduplicated = labelled.groupBy("text_key", "size").agg(
        F.round(F.avg("label"), 6).alias("label")
    )
    ordered_keys = sample_by_hash(deduplicated, "text_key", config.max_texts)
    texts, targets = fetch_sample(
        docs, ordered_keys, config.max_texts, config.max_bytes
    )
    feature_batches = [
        extract_passage_features(texts[batch], config.passage_words)
        for batch in iter_slices(texts)
    ]
    if not feature_batches:
        feature_batches, targets = [
            extract_passage_features(pa.array([""]), config.passage_words)
        ], [1.0]
    features = np.concatenate([rows for rows, _ in feature_batches])
    bag_offsets = bounds(
        np.concatenate([np.diff(offsets) for _, offsets in feature_batches])
    )
    layers = _train(features, bag_offsets, np.array(targets, np.float32), config)
    return QualityModel(config.passage_words, layers)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``key_passage``.

    Only the text column is read, and all of its passages are used. A null or blank text is treated
    as one empty passage. ``key_passage`` is the zero-based index of the first passage with the
    highest attention weight.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, bag_offsets = extract_passage_features(texts, model.passage_words)
        activations = forward(model.layers, features.astype(np.float64), bag_offsets)
        attention_order = np.lexsort((-activations.attention, segment_ids(bag_offsets)))
        return {
            "score": activations.score,
            "predicted": (activations.score >= threshold).astype(np.int32),
            "key_passage": attention_order[bag_offsets[:-1]] - bag_offsets[:-1],
        }

    return with_struct_fields(
        docs,
        apply_text_udf(score_batch, "score double, predicted int, key_passage long"),
    )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and each text's row offsets into it.

    Each text is split into evenly sized passages of at most ``passage_words`` words.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_ids = segment_ids(words.offsets)
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    bag_offsets = bounds(n_passages)
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        bag_offsets[text_ids] + positions * n_passages[text_ids] // n_words[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=bag_offsets[-1])

    def count_by_passage(bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids * n_bins + bins, minlength=len(sizes) * n_bins
        ).reshape(-1, n_bins)

    word_bytes, byte_offsets = to_utf8_buffers(words.distinct)
    group_bits = sum(
        np.isin(np.arange(256), list(g)) << i for i, g in enumerate(_CHARACTER_GROUPS)
    )
    group_masks = np.bitwise_or.reduceat(group_bits[word_bytes], byte_offsets[:-1])
    length_bins = np.digitize(pc.utf8_length(words.distinct).to_numpy(), _LENGTH_EDGES)
    _, distinct_keys = number(passage_ids * len(words.distinct) + words.codes)
    n_distinct = np.bincount(
        distinct_keys // max(len(words.distinct), 1), minlength=len(sizes)
    )
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (positions > 0)
    counts = [
        count_by_passage(group_masks[words.codes], 256)
        @ (np.arange(256)[:, None] >> np.arange(8) & 1).astype("d"),
        count_by_passage(length_bins[words.codes], len(_LENGTH_EDGES) + 1),
        count_by_passage(flag_repeated_words(words), 2)[:, 1],
        count_by_passage(repeats_previous, 2)[:, 1],
        sizes - n_distinct,
        count_by_passage(_word_buckets(words.distinct)[words.codes], _WORD_BUCKETS),
    ]
    ratios = np.column_stack(counts) / np.maximum(sizes, 1)[:, None]
    return (
        np.column_stack([sizes / passage_words, ratios]).astype(np.float32),
        bag_offsets,
    )


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage and the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def forward(layers: dict, features: np.ndarray, bag_offsets: np.ndarray) -> Activations:
    """Run the forward pass on the bags delimited by ``bag_offsets``. Bags must be non-empty."""
    bag_ids = segment_ids(bag_offsets)
    encoded = np.maximum(features @ layers["encoder"] + layers["encoder_bias"], 0)
    content = np.tanh(encoded @ layers["content"])
    gate = _sigmoid(encoded @ layers["gate"])
    attention_logits = (content * gate) @ layers["attention"]
    attention = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, bag_offsets[:-1])[bag_ids]
    )
    attention /= segment_sums(attention, bag_offsets)[bag_ids]
    pooled = segment_sums(attention[:, None] * encoded, bag_offsets)
    score = _sigmoid(pooled @ layers["output"] + layers["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradients(
    layers: dict, features: np.ndarray, bag_offsets: np.ndarray, targets: np.ndarray
) -> dict:
    """Return the gradient of the bags' mean cross-entropy loss with respect to each layer."""
    encoded, content, gate, attention, pooled, score = forward(
        layers, features, bag_offsets
    )
    bag_ids = segment_ids(bag_offsets)
    error = (score - targets) / len(targets)
    d_attention_logits = (
        error[bag_ids] * attention * ((encoded - pooled[bag_ids]) @ layers["output"])
    )
    d_product = np.outer(d_attention_logits, layers["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = np.outer(error[bag_ids] * attention, layers["output"])
    d_encoded += d_content @ layers["content"].T + d_gate @ layers["gate"].T
    d_encoded *= encoded > 0
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_attention_logits,
        "output": pooled.T @ error,
        "output_bias": error.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _word_buckets(words: pa.Array) -> np.ndarray:
    """Hash words into buckets, ignoring case and leading or trailing punctuation."""
    word_bytes, offsets = to_utf8_buffers(
        pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()")
    )
    positions = np.arange(len(word_bytes)) - offsets[segment_ids(offsets)]
    hashes = (positions << 8 | word_bytes).astype(np.uint32) * np.uint32(0x9E3779B1)
    return (
        segment_sums((hashes ^ hashes >> 15) * np.uint32(0x85EBCA77) >> 16, offsets)
        % _WORD_BUCKETS
    )


def _train(
    features: np.ndarray,
    bag_offsets: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> dict:
    """Train with Adam and learning rate decay. The L2 penalty limits overfitting to noisy labels."""
    rng = np.random.default_rng(config.seed)
    hidden_dim = config.hidden
    attention_dim = config.attention
    shapes = {
        "encoder": (features.shape[1], hidden_dim),
        "encoder_bias": hidden_dim,
        "content": (hidden_dim, attention_dim),
        "gate": (hidden_dim, attention_dim),
        "attention": attention_dim,
        "output": hidden_dim,
        "output_bias": 1,
    }
    layers = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    first_moments = dict.fromkeys(layers, 0.0)
    second_moments = dict.fromkeys(layers, 0.0)
    bag_sizes = np.diff(bag_offsets)
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(targets), size=_BAGS_PER_STEP)
        inputs = features[concat_ranges(bag_offsets[batch], bag_sizes[batch])].astype(
            np.float64
        )
        lr = config.rate * (1 - step / config.steps) * (1 - 0.999**step) ** 0.5
        for name, grad in compute_gradients(
            layers, inputs, bounds(bag_sizes[batch]), targets[batch]
        ).items():
            if name in ("encoder", "output"):
                grad = grad + config.penalty * layers[name]
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad**2 - second_moments[name])
            layers[name] -= (
                lr
                / (1 - 0.9**step)
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return layers
