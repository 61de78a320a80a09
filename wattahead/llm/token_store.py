"""ORC storage for token ids, sorted by document id.

ORC stores the id lists with integer run-length encoding, in stripes that tasks read independently.
Each row group is indexed with min/max statistics and a Bloom filter on ``doc_id``, so lookups skip
the files, stripes and row groups that cannot contain the requested documents.

    <path>/tokens/    doc_id, shard, shard_start, n_tokens, token_ids; one file per shard
    <path>/shards/    each shard's id range and global token offset; written last
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattahead.llm.batches import bounds, map_texts, iter_slices
from wattahead.llm.tables import text_or_empty
from wattahead.llm.tokens import (
    ENCODED_BYTES,
    TOKEN_DTYPE,
    append_end,
    encode,
    broadcast_tokenizer,
)

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_id long, last_id long, n_docs long, n_tokens long, tokens_before long"

_MAX_BROADCAST_SHARDS = 2_000_000


@dataclass(frozen=True)
class StorageLayout:
    """ORC settings for split size, data skipping and compression."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1000
    bloom_error: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict:
        """Return the ORC writer options."""
        return {
            "compression": self.compression,
            # Format 0.12 supports RLE v2, which includes delta encoding and bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids sorted by ``doc_id``.

    ``path`` must not already exist. Spark chooses the shard count unless ``shards`` is set. A null
    text is stored as just ``end_id``. Null ids sort first, ties are broken by text hash, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces an empty
    store.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for chunk in iter_slices(batch["text"], ENCODED_BYTES):
                ids, offsets = append_end(
                    *encode(tokenizer_bc, batch["text"][chunk]), end_id
                )
                token_ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "shard": batch["shard"][chunk],
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
                yield pa.record_batch(columns)
                tokens_written += offsets[-1]

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    map_texts(ordered, encode_shard, TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    shard_stats = (
        spark.read.schema(TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    shard_stats.withColumn(
        "tokens_before", running_total - F.col("n_tokens")
    ).write.orc(f"{path}/shards")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, optionally filtered by id.

    ``start`` is the document's global token offset in the store. Filters on ``doc_id``, whether
    passed here or applied later, are pushed down to the ORC indexes.
    """
    tokens = spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    shards = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "tokens_before")
    )
    if shards.count() <= _MAX_BROADCAST_SHARDS:
        shards = F.broadcast(shards)
    start = F.col("tokens_before") + F.col("shard_start")
    joined = tokens.join(shards, "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` from :func:`read_tokens` with a CRC-32 of their little-endian bytes."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"].flatten().to_numpy().view(TOKEN_DTYPE)
            offsets = bounds(batch["token_ids"].value_lengths().to_numpy())
            checksums = pa.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    selected = tokens.select("doc_id", "start", "n_tokens", "token_ids")
    return map_texts(
        selected,
        checksum_batches,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
