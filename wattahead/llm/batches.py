"""Arrow and NumPy helpers for processing text columns in size-limited slices."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1_500_000
SLICE_ROWS = 4096
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of a few slices, unless the session already sets a limit.

    By default, Spark batches up to 10,000 texts and keeps several copies of them off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to rows containing full documents."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, *extra_arrays: pa.Array
) -> Iterator[slice]:
    """Split a batch into row slices. Each slice exceeds ``max_bytes`` by at most its last row."""
    byte_offsets = bounds(
        sum(
            pc.binary_length(array).fill_null(0).to_numpy()
            for array in (texts, *extra_arrays)
        )
    )
    start = 0
    while start < len(texts):
        stop = min(
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes),
            start + SLICE_ROWS,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(kernel: Callable[[pa.Array], Mapping], schema_ddl: str) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, returning a struct matching ``schema_ddl``.

    The kernel receives size-limited slices, with nulls replaced by empty strings, and must return
    a mapping with one array per struct field.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_slices(texts):
            result = kernel(texts[row_slice].fill_null(""))
            columns = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return apply_kernel("text")


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` over all pairs."""
    offsets = bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each segment. Empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """View UTF-8 bytes and offsets as a string array; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def as_list(texts: pa.Array) -> list:
    """Convert to a Python list, about ten times as fast as ``to_pylist`` for short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def number(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``values`` into integer codes and distinct values, in order of first appearance."""
    return pd.factorize(values, size_hint=len(values) // 8 + 1)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``codes`` are indices into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space and code points 9 to 13)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    offsets = bounds(is_nonempty)[word_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
    )
