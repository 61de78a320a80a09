"""Pack examples into training sequences using vector bin packing (Panigrahy et al., 2011).

Each piece consumes tokens, one segment and loss tokens, and a sequence has a limit on all three.
The current sequence is filled greedily with the piece whose demand vector has the largest weighted
dot product with the remaining capacity, which groups examples with complementary demands.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.llm.batches import map_texts, segment_ids, iter_slices
from wattahead.llm.tables import text_or_empty
from wattahead.llm.tokens import (
    ENCODED_BYTES,
    TOKEN_DTYPE,
    append_end,
    encode,
    broadcast_tokenizer,
)

PIECES_SCHEMA = """doc_id long, start long, length long, loss_tokens long, doc_tokens long,
    sequence_id long, offset long, token_ids binary"""

_SEQUENCE_BITS = 36
_TIGHT_LIMIT_RATIO = 1.02


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    If more than ``max_padding`` tokens remain and no whole piece fits, a piece is split to fill
    them. With ``None``, an example is split only if it is too large for an empty sequence.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_examples(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    tokenizer: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row and assign every token to exactly one piece of one sequence.

    An example consists of the optional ``prompt_col`` tokens, which are excluded from the loss,
    followed by the ``text`` tokens and ``eos_id``, which are included. The result follows
    ``PIECES_SCHEMA``: a piece holds its example's tokens from ``start`` as little-endian 32-bit
    ``token_ids``, of which the last ``loss_tokens`` contribute to the loss. Pieces in a sequence
    are contiguous from offset 0.

    No shuffle is needed. Each task sorts its rows by hash and packs a few megabytes at a time, so
    task retries are deterministic, although the output depends on partitioning. Sequence ids are
    unique but not consecutive. Null texts and prompts are treated as empty, rows with a null or
    duplicate ``doc_id`` are packed normally, ties go to the earlier piece, and other columns are
    ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def pack_batch(batch: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        prompt_ids, prompt_offsets = encode(tokenizer_broadcast, batch["prompt"])
        text_ids, text_offsets = append_end(
            *encode(tokenizer_broadcast, batch["text"]), eos_id
        )
        token_ids = (
            np.insert(text_ids, text_offsets[segment_ids(prompt_offsets)], prompt_ids)
            if prompt_col
            else text_ids
        )
        offsets = prompt_offsets + text_offsets
        assignments = assign_to_sequences(
            np.diff(offsets), np.diff(prompt_offsets), limits
        )
        example_idx, start, length, loss_tokens, sequence_idx, offset = assignments.T
        piece_starts = offsets[example_idx] + start
        columns = {
            "doc_id": batch["doc_id"].take(example_idx),
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "doc_tokens": np.diff(offsets)[example_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": offset,
            "token_ids": [
                token_ids[pos : pos + size].tobytes()
                for pos, size in zip(piece_starts, length)
            ],
        }
        return pa.record_batch(columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = None
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODED_BYTES, batch["prompt"]):
                pieces = pack_batch(
                    batch[row_slice],
                    next_sequence_id or batch["first_sequence"][0].as_py(),
                )
                next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
                yield pieces

    examples = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col(prompt_col) if prompt_col else F.lit(None), F.lit("")).alias(
            "prompt"
        ),
        text_or_empty().alias("text"),
    ).sortWithinPartitions(F.xxhash64("doc_id", "prompt", "text"))
    first_sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return map_texts(
        examples.withColumn("first_sequence", first_sequence_id),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into a row per sequence with padded ``token_ids`` and ordered ``segments``.

    A segment's ``offset``, ``length`` and ``loss_tokens`` define the attention and loss masks. Each
    group contains at most ``limits.segments`` rows.
    """
    piece_struct = F.struct(
        "offset", "length", "loss_tokens", "doc_id", "start", "token_ids"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["token_ids"])
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(token_ids, limits.tokens * TOKEN_DTYPE.itemsize, padding).alias(
            "token_ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "segments"
        ),
    )


def assign_to_sequences(
    example_lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Assign examples to sequences, excluding their first ``prompt_lengths`` tokens from the loss.

    Returns one row per piece: example index, start, length, loss tokens, sequence index and offset.

    The unnormalized dot product favours large pieces, leaving small ones in underfilled sequences
    when the segment limit is tight. If the sequence count is well above the lower bound, packing
    is repeated with demands normalized to unit length, and the result with fewer sequences is used.
    """

    def count_sequences(assignments: np.ndarray) -> int:
        return assignments[:, 4].max(initial=-1) + 1

    example_idx, start, length = _split_oversized(
        example_lengths, prompt_lengths, limits
    )
    loss_tokens = np.clip(start + length - prompt_lengths[example_idx], 0, length)
    pieces = np.stack([example_idx, start, length, loss_tokens])
    lower_bound = _capacity_fractions(length, loss_tokens, limits).sum(axis=1).max()
    packed_by_size = _fill_sequences(pieces, limits, by_shape=False)
    if count_sequences(packed_by_size) <= math.ceil(_TIGHT_LIMIT_RATIO * lower_bound):
        return packed_by_size
    return min(
        packed_by_size,
        _fill_sequences(pieces, limits, by_shape=True),
        key=count_sequences,
    )


def _capacity_fractions(
    length: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the fraction of the token, segment and loss token limits that each piece uses."""
    segment_fraction = np.ones_like(length) / limits.segments
    return np.array(
        [length / limits.tokens, segment_fraction, loss_tokens / limits.loss_tokens]
    )


def _fill_sequences(
    pieces: np.ndarray, limits: SequenceLimits, by_shape: bool
) -> np.ndarray:
    """Fill sequences one at a time, greedily selecting the piece with the largest dot product."""
    is_full = pieces[2] == limits.tokens
    assignments = [
        (*piece, sequence_idx, 0)
        for sequence_idx, piece in enumerate(pieces[:, is_full].T.tolist())
    ]
    example_idx, start, length, loss_tokens = np.ascontiguousarray(pieces[:, ~is_full])
    # Weight each resource by the number of sequences its total demand alone would require.
    weights = _capacity_fractions(length, loss_tokens, limits).sum(axis=1)

    def compute_demand(index: int | slice) -> np.ndarray:
        demand = _capacity_fractions(length[index], loss_tokens[index], limits)
        return demand / np.sqrt(weights @ demand**2) if by_shape else demand

    demands, is_pending, sequence_idx = (
        compute_demand(slice(None)),
        np.ones(len(example_idx), bool),
        len(assignments),
    )
    unit_weights = weights / (limits.tokens, limits.segments, limits.loss_tokens)
    while is_pending.any():
        free_tokens = limits.tokens
        free_loss_tokens = limits.loss_tokens
        for free_segments in range(limits.segments, 0, -1):
            fits = (
                is_pending & (length <= free_tokens) & (loss_tokens <= free_loss_tokens)
            )
            fit_lengths = length
            if not fits.any():
                if limits.max_padding is None or free_tokens <= limits.max_padding:
                    break
                fit_lengths = np.minimum(
                    free_tokens, length - loss_tokens + free_loss_tokens
                )
                fits = is_pending & (fit_lengths > 0)
                if not fits.any():
                    break
            weighted_capacity = unit_weights * (
                free_tokens,
                free_segments,
                free_loss_tokens,
            )
            best = np.where(
                fits, (weighted_capacity[:, None] * demands).sum(axis=0), -1
            ).argmax()
            size = fit_lengths[best]
            remainder = length[best] - fit_lengths[best]
            used_loss_tokens = max(loss_tokens[best] - remainder, 0)
            assignments.append(
                (
                    example_idx[best],
                    start[best],
                    size,
                    used_loss_tokens,
                    sequence_idx,
                    limits.tokens - free_tokens,
                )
            )
            free_tokens = free_tokens - size
            free_loss_tokens = free_loss_tokens - used_loss_tokens
            start[best], length[best], loss_tokens[best] = (
                start[best] + size,
                remainder,
                loss_tokens[best] - used_loss_tokens,
            )
            if remainder:
                demands[:, best] = compute_demand(best)
            is_pending[best] = remainder > 0
        sequence_idx += 1
    return np.array(assignments, np.int64).reshape(-1, 6)


def _split_oversized(
    example_lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Split each example into the longest pieces that fit in an empty sequence."""
    pieces = []
    for example_idx, (length, prompt_length) in enumerate(
        zip(example_lengths.tolist(), prompt_lengths.tolist())
    ):
        start = 0
        while start < length:
            end = min(
                length,
                start + limits.tokens,
                max(start, prompt_length) + limits.loss_tokens,
            )
            pieces.append((example_idx, start, end - start))
            start = end
    return np.array(pieces, np.int64).reshape(-1, 3).T
