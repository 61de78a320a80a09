"""Tests for SimHash fingerprints, covering masks and clusters against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SAMPLE_DIR,
    make_documents_df,
    generate_text,
    sample_rows,
    split_text,
)
from wattahead.llm import jobs, simhash
from wattahead.llm.components import connected_components


def reference_simhash(text):
    words = split_text(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= radius and components[left] is not components[
            right
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_components(fp for _, fp in fingerprints)

    def get_min_doc_id(fp):
        return min(
            (
                i
                for i, other_fp in fingerprints
                if other_fp in components[fp] and i is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize(
    "radius, free", [(1, 2**64 - 1), (3, 2**64 - 1), (3, 0xF0F0F0F0F7)]
)
def test_masks_cover_every_combination_of_differing_bits(radius, free):
    masks = simhash.covering_masks(radius, free)
    for bits in combinations([1 << i for i in range(64) if free >> i & 1], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_sample_corpus_clusters_match_reference(spark):
    actual = Counter(map(tuple, jobs.near_duplicates(spark, SAMPLE_DIR).collect()))
    assert actual == reference_clusters(sample_rows())


def test_edge_case_clusters_match_reference(spark):
    actual = simhash.cluster_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(EDGE_CASE_ROWS)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    set_bits = [rng.sample(range(63), rng.randint(2, 5)) for _ in range(400)]
    fingerprints = {sum(1 << bit for bit in positions) for positions in set_bits}
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "bits long")
    roots = dict(
        connected_components(simhash.link_fingerprints(df, max_bucket=16)).collect()
    )
    expected = {
        fp: min(component)
        for fp, component in reference_components(fingerprints).items()
        if min(component) != fp
    }
    assert roots == expected and 50 < len(expected) < 350


def test_chain_and_star_components_use_smallest_node_as_root(spark):
    edges = (
        [(n, n + 1) for n in range(40)] + [(500, n) for n in range(100, 400)] + [(7, 7)]
    )
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    long_text = generate_text(1, 3000)
    duplicates = [
        (21, long_text),
        (20, long_text.upper() + " more"),
        (None, long_text),
        (22, long_text),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    deduplicated = simhash.drop_near_duplicates(docs)
    dropped_rows = [
        (2, ""),
        EDGE_CASE_ROWS[2],
        (None, None),
        (21, long_text),
        (None, long_text),
        (22, long_text),
    ]
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        {*EDGE_CASE_ROWS, *duplicates} - {*dropped_rows}
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
