"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed byte
n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): the distance to a codeword
is the sum of the per-bit losses, weighted by each classifier's accuracy on that language.
"""

from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattahead.llm.batches import (
    bounds,
    segment_ids,
    segment_sums,
    iter_slices,
    apply_text_udf,
    to_utf8_buffers,
)
from wattahead.llm.columns import with_struct_fields
from wattahead.llm.sampling import fetch_sample, text_keys
from wattahead.llm.top import passes_hash_prefilter
from wattahead.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 4
_SNIPPET_CHARS = (12, 40, 120, 400)
_VALIDATION_EVERY = 8
_BATCH_SIZE = 128
_EPOCHS = 2
_LEARNING_RATE = 0.3


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have one row per language, and ``weights``
    has one row per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray


def build_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return a code matrix of +1 and -1 values with one row per language.

    Up to 6 languages use the exhaustive code, with one bit per binary partition. For more, the
    best-separated of several random codes with ``10 * log2(n_languages)`` bits is selected.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2**n_languages // 2))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1, round(10 * np.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_languages(
    docs: DataFrame, texts_per_language: int = 500, max_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang`` using a deterministic sample of whole texts.

    Up to ``texts_per_language`` distinct texts per language are sampled round-robin until
    ``max_bytes`` is reached. Rows with a null language or no letters are ignored.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keys = materialize(text_keys(valid_docs, F.col("lang").alias("label")).distinct())
    label_counts = keys.groupBy("label").count()
    n_languages = label_counts.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} are supported"
        )

    # Prefilter by hash so that even the largest window partition is only a few times the quota.
    passes_prefilter = passes_hash_prefilter(
        F.col("text_key"), texts_per_language, F.col("count")
    )
    candidate_keys = keys.join(F.broadcast(label_counts), "label").filter(
        passes_prefilter
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("text_key"))
    ranked_keys = candidate_keys.withColumn("turn", rank).filter(
        F.col("turn") <= texts_per_language
    )
    max_texts = n_languages * texts_per_language
    return _train(
        *fetch_sample(
            valid_docs, ranked_keys.orderBy("turn", "label"), max_texts, max_bytes
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Only ``text`` is read. A prediction is ambiguous unless it beats the runner-up by at least
    ``min_score_gap``. Ties are broken alphabetically. If the text is null or has no letters, or the
    model has no languages, the prediction is ``und`` with score 0 and is flagged as ambiguous.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> dict:
        languages, codewords, decoding_weights, weights = model_broadcast.value
        margins = _margins(weights, _extract_ngram_features(texts))
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distance = (
            positive_loss @ (decoding_weights * (codewords > 0)).T
            + negative_loss @ (decoding_weights * (codewords < 0)).T
        )
        # Column 0 represents UNDETERMINED and is selected only when all other scores are 0.
        scores = np.zeros((len(texts), max(len(languages), 1) + 1))
        similarity = np.exp(
            distance.min(axis=1, keepdims=True, initial=np.inf) - distance
        )
        scores[:, 1 : len(languages) + 1] = similarity / similarity.sum(
            axis=1, keepdims=True
        )
        scores[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = 0
        second_score, top_score = np.sort(scores)[:, -2:].T
        return {
            "lang_pred": np.array([UNDETERMINED, *languages], object)[
                scores.argmax(axis=1)
            ],
            "score": top_score,
            "ambiguous": top_score - second_score < min_score_gap,
        }

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(docs, apply_text_udf(predict_batch, schema))


class _NgramFeatures(NamedTuple):
    """One sparse row per text: square roots of relative n-gram frequencies, with unit L2 norm."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad texts, collapsing each run of ASCII non-letters to one space."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    )
    is_letter = (data >= ord("a")) & ((data <= ord("z")) | (data > 127))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(is_letter, data, ord(" "))[keep_mask], bounds(
        segment_sums(keep_mask, offsets)
    )


def _extract_ngram_features(texts: pa.Array) -> _NgramFeatures:
    data, offsets = _normalize_texts(texts)
    # Pack the row index and hash bucket into 32 bits, which fits four times ``SLICE_ROWS`` rows.
    row_bits = segment_ids(offsets).astype(np.uint32) << _HASH_BITS
    ngrams = np.zeros(len(data) + 1, np.uint32)
    keys = []
    for byte_idx in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[byte_idx:]
        buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
        keys.append(
            (row_bits[byte_idx:] | buckets)[
                row_bits[byte_idx:] == row_bits[: len(ngrams)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    boundaries = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    keys = keys[boundaries[:-1]]
    counts = np.diff(boundaries).astype(np.float32)
    offsets = bounds(np.bincount(keys >> _HASH_BITS, minlength=len(texts)))
    frequencies = counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    return _NgramFeatures(
        (keys & (1 << _HASH_BITS) - 1).astype(np.intp), np.sqrt(frequencies), offsets
    )


def _margins(weights: np.ndarray, features: _NgramFeatures) -> np.ndarray:
    margins = [
        segment_sums(
            bit_weights.take(features.buckets) * features.values, features.offsets
        )
        for bit_weights in weights
    ]
    return np.stack(margins, axis=1).astype(np.float64)


def _train(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Train the per-bit classifiers with Adagrad, varying snippet length to handle short texts."""
    languages = sorted(set(labels))
    codewords = build_codewords(len(languages))
    snippets = []
    classes = []
    lengths = cycle(_SNIPPET_CHARS)
    for text, label in zip(texts.to_pylist(), np.searchsorted(languages, labels)):
        start = 0
        while start < len(text):
            snippets.append(text[start : (start := start + next(lengths))])
            classes.append(label)
    snippets = pa.array(snippets, pa.string())
    classes = np.array(classes, np.intp)
    order = np.random.default_rng(0).permutation(len(classes))
    val_indices, train_indices = np.split(order, [len(order) // _VALIDATION_EVERY])
    class_weights = len(classes) / np.bincount(classes) / max(len(languages), 1)

    weights = np.zeros((codewords.shape[1], 1 << _HASH_BITS), np.float32)
    squared_grad_sums = np.full_like(weights, 0.01)
    batches = [
        train_indices[start : start + _BATCH_SIZE]
        for start in range(0, len(train_indices), _BATCH_SIZE)
    ]
    for batch in batches * _EPOCHS:
        features = _extract_ngram_features(snippets.take(batch))
        targets = codewords[classes[batch]]
        residuals = (
            targets - np.tanh(_margins(weights, features) / 2)
        ) * class_weights[classes[batch], None]
        active_buckets, bucket_indices = np.unique(
            features.buckets, return_inverse=True
        )
        for bit, bit_residuals in enumerate(
            np.repeat(residuals, np.diff(features.offsets), axis=0).T
        ):
            gradient = np.bincount(bucket_indices, bit_residuals * features.values)
            squared_grad_sums[bit, active_buckets] += gradient**2
            weights[bit, active_buckets] += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_grad_sums[bit, active_buckets])
            )

    correct_counts = np.ones_like(codewords)
    for row_slice in iter_slices(snippets.take(val_indices)):
        bit_residuals = val_indices[
            row_slice
        ]  # Reused here for the validation row indices.
        is_correct = (
            _margins(weights, _extract_ngram_features(snippets.take(bit_residuals)))
            * codewords[classes[bit_residuals]]
            > 0
        )
        np.add.at(correct_counts, classes[bit_residuals], is_correct)
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.mean(axis=1, keepdims=True),
        weights,
    )
