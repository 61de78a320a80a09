"""Deterministic, size-limited sampling of labelled texts for training small classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.llm.tables import text_or_empty


def text_keys(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each text's hash as ``text_key``, its ``size`` in bytes and any extra ``columns``.

    Sampling by this key counts duplicates once and is independent of ids, row order and
    partitioning.
    """
    text = text_or_empty()
    return docs.select(
        F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("size"), *columns
    )


def fetch_sample(
    docs: DataFrame, ordered_keys: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Collect the full texts and ``label`` values for the first rows of ``ordered_keys``.

    ``ordered_keys`` has the columns from :func:`text_keys`. Its first ``max_rows`` rows are read in
    order, skipping any that exceed the remaining ``max_bytes`` budget, so both limits are enforced
    before any text is collected.
    """
    keys, labels = [], []
    for key, size, label in ordered_keys.select("text_key", "size", "label").take(
        max_rows
    ):
        if size <= max_bytes:
            max_bytes -= size
            keys.append(key)
            labels.append(label)
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"text_key": pa.array(keys, pa.int64())})
    )
    sample = (
        docs.select(
            F.xxhash64(text_or_empty()).alias("text_key"), text_or_empty().alias("text")
        )
        .join(F.broadcast(sample_keys), "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .toArrow()
    )
    index_by_key = {
        key: index for index, key in enumerate(sample["text_key"].to_pylist())
    }
    indices = pa.array([index_by_key[key] for key in keys], pa.int64())
    return sample["text"].combine_chunks().take(indices), labels
