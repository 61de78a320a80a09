"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

A covering family is a set of bit masks such that any ``radius`` differing bits are all masked out
by at least one mask. Every pair of fingerprints within that Hamming distance therefore shares a
bucket in at least one hash table.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.llm.batches import bounds, segment_ids, apply_text_udf
from wattahead.llm.columns import unique_column_name
from wattahead.llm.components import connected_components
from wattahead.operators.joins import skew_join_summary
from wattahead.session import materialize

ALL_BITS = (1 << 64) - 1
HASH_SEED = 42
_BUCKET_KEY = ["mask", "masked"]
_VOTE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a 64-bit fingerprint by strict bitwise majority vote over XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def covering_masks(radius: int, free_bits: int = ALL_BITS) -> list[int]:
    """Return masks over ``free_bits`` such that any ``radius`` bits are excluded by some mask.

    Each bit is assigned a non-zero vector of length ``radius + 1`` over GF(2), and mask ``v``
    includes the bits whose vector has an odd dot product with ``v``. No ``radius`` vectors span
    that space, so some non-zero ``v`` is orthogonal to all of them.
    """
    n_masks = 2 ** (radius + 1) - 1
    bits = [1 << position for position in range(64) if free_bits >> position & 1]
    return [
        sum(
            bit
            for index, bit in enumerate(bits)
            if ((index % n_masks + 1) & v).bit_count() % 2
        )
        for v in range(1, n_masks + 1)
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Return edges whose connected components are the near-duplicate clusters of ``bits``.

    Two distinct values are connected if and only if they are linked, directly or transitively,
    within Hamming distance ``radius``.

    Each bucket emits a spanning forest instead of all its pairs. Buckets with more than
    ``max_bucket`` members are split with a new covering family over their masked-out bits until
    they are small enough. Each split preserves all links and roughly halves the masked-out bits,
    so ``max_bucket`` bounds memory without affecting the clusters.
    """
    if not 0 <= radius <= 7 or max_bucket < 2 ** (radius + 1):
        raise ValueError(
            "radius must be 0 to 7, and max_bucket at least 2 ** (radius + 1)"
        )
    pending = fingerprints.select("bits", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    edges = None
    while masks:
        entries = pending.select(
            "bits", F.explode(_refine_masks(masks, radius)).alias("mask")
        )
        entries = entries.withColumn("masked", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = entries.groupBy(_BUCKET_KEY).count()
        n_free_bits = F.bit_count(F.bitwise_not("mask"))
        hot_buckets = materialize(
            sizes.filter(F.least("count", F.pow(2, n_free_bits)) > max_bucket)
        )
        masks = [row.mask for row in hot_buckets.select("mask").distinct().collect()]
        if masks:
            pending = skew_join_summary(entries, hot_buckets, _BUCKET_KEY, "left_semi")
            entries = skew_join_summary(entries, hot_buckets, _BUCKET_KEY, "left_anti")
        buckets = entries.groupBy(_BUCKET_KEY).agg(
            F.collect_set("bits").alias("members")
        )
        candidates = buckets.filter(F.size("members") > 1).select("members")
        new_edges = candidates.mapInArrow(
            partial(_spanning_forests, radius), "node long, root long"
        )
        edges = new_edges if edges is None else edges.union(new_edges)
    return edges


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Return ``doc_id``, a hex ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint 0 and are linked
    like any other. Rows with null ids are clustered too, and ``component_id`` is null only if
    every id in the cluster is null. Duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    clusters = _assign_clusters(docs, shingle_words, radius, max_bucket)
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. Rows with
    the same id and text are treated as one.
    """
    clusters = _assign_clusters(docs, shingle_words, radius, max_bucket)
    key = unique_column_name(docs, "row_key")
    duplicates = clusters.filter(F.col("row_key") != F.col("leader.row_key"))
    deduped = docs.withColumn(key, _row_key()).dropDuplicates([key])
    return deduped.join(
        duplicates.select(F.col("row_key").alias(key)), key, "left_anti"
    ).drop(key)


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _assign_clusters(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Add each row's cluster representative as ``leader``. Equal fingerprints share a graph node."""

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"bits": [simhash(text, shingle_words) for text in encoded]}

    bits = apply_text_udf(compute_fingerprints, "bits long")["bits"]
    hashed_docs = materialize(
        docs.select("doc_id", _row_key().alias("row_key"), bits.alias("bits"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    fingerprints = materialize(
        hashed_docs.groupBy("bits").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(fingerprints, radius, max_bucket)
    )
    clustered = fingerprints.join(
        components.withColumnRenamed("node", "bits"), "bits", "left"
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "bits"))
    representatives = clustered.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = skew_join_summary(clustered.drop("first"), representatives, ["root"])
    return skew_join_summary(hashed_docs, assignments.drop("root"), ["bits"])


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Return masks that extend a row's ``mask`` with a covering family over its unset bits."""

    def to_long_literal(bits: int) -> str:
        return f"{bits - (bits >> 63 << 64)}L"

    map_entries = []
    for base_mask in (mask & ALL_BITS for mask in masks):
        refined = {
            base_mask | extra for extra in covering_masks(radius, ALL_BITS ^ base_mask)
        }
        map_entries.append(
            f"{to_long_literal(base_mask)}, array({', '.join(map(to_long_literal, sorted(refined)))})"
        )
    return F.expr(f"map({', '.join(map_entries)})[mask]")


def _spanning_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise and emit edges to their union-find roots."""
    for batch in batches:
        bits = batch["members"].flatten().to_numpy()
        offsets = bounds(batch["members"].value_lengths().to_numpy())
        bucket_ends = offsets[1:][segment_ids(offsets)]
        unsigned = bits.view(np.uint64)
        parent = np.arange(len(bits))
        left = np.arange(len(bits))
        for gap in range(1, np.diff(offsets).max(initial=0)):
            left = left[left + gap < bucket_ends[left]]
            matches = left[
                np.bitwise_count(unsigned[left] ^ unsigned[left + gap]) <= radius
            ]
            _union(parent, matches, matches + gap)
        root = _find(parent, np.arange(len(bits)))
        is_non_root = root != np.arange(len(bits))
        yield pa.record_batch(
            {"node": bits[is_non_root], "root": bits[root[is_non_root]]}
        )


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while ((ancestors := parent[roots]) != roots).any():
        parent[nodes] = roots = ancestors
    return roots


def _union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parent, left)
        right = _find(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parent[np.maximum(left, right)] = np.minimum(left, right)
