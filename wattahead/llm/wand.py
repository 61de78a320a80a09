"""Retrieve all items that meet a score threshold using block-max WAND (Ding and Suel, 2011).

Each query keeps a cursor in the posting list of each of its terms. Per-term maximum impacts
identify the pivot, the first item that could meet the threshold. The maximum impacts of the blocks
around the pivot then determine whether to skip those blocks or score the pivot. Each step is
vectorized across queries, so it takes only a few array operations.
"""

from typing import NamedTuple

import numpy as np

from wattahead.llm.batches import bounds, segment_ids

_SCORE_TOLERANCE = 1e-7


class InvertedIndex(NamedTuple):
    """An inverted index with postings sorted by the key ``term * n_items + item``."""

    n_items: int
    keys: np.ndarray
    impacts: np.ndarray
    term_offsets: np.ndarray
    term_max: np.ndarray
    block: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray


def build_inverted_index(
    terms: np.ndarray, items: np.ndarray, impacts: np.ndarray, block_size: int = 32
) -> InvertedIndex:
    """Build an index from distinct (term, item) pairs. Term ids must be contiguous from 0."""
    order = np.lexsort((items, terms))
    terms = terms[order]
    items = items[order]
    impacts = impacts[order]
    n_items = int(items.max(initial=0)) + 1
    offsets = bounds(np.bincount(terms))
    block_starts = np.flatnonzero(
        (np.arange(len(terms)) - offsets[terms]) % block_size == 0
    )
    block_offsets = np.append(block_starts, len(terms))
    return InvertedIndex(
        n_items,
        terms.astype(np.int64) * n_items + items,
        impacts,
        offsets,
        np.maximum.reduceat(impacts, offsets[:-1]),
        segment_ids(block_offsets),
        np.maximum.reduceat(impacts, block_starts),
        items[block_offsets[1:] - 1],
    )


def retrieve(
    index: InvertedIndex, query: np.ndarray, term: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query, item and score arrays for all matches scoring at least ``threshold``.

    A score is the sum of the matching terms' impacts. ``query`` and ``term`` are parallel arrays
    listing each query's distinct terms.
    """
    threshold -= _SCORE_TOLERANCE
    cursor = index.term_offsets[term]
    hits = [(query[:0], cursor[:0], index.impacts[:0])]
    while len(cursor):
        item = index.keys[cursor] - term * index.n_items
        order = np.argsort(query * index.n_items + item, kind="stable")
        query, term, item = query[order], term[order], item[order]
        starts, group = _group_cursors_by_query(query)
        upper_bound = np.cumsum(index.term_max[term])
        upper_bound -= np.append(0, upper_bound)[starts][group]
        pivot = np.minimum.reduceat(
            np.where(upper_bound >= threshold, item, index.n_items), starts
        )[group]

        query, term, item, pivot = (
            x[pivot < index.n_items] for x in (query, term, item, pivot)
        )
        starts, group = _group_cursors_by_query(query)
        end = index.term_offsets[term + 1]
        posting = np.searchsorted(index.keys, term * index.n_items + pivot)
        contributes = (item <= pivot) & (posting < end)
        posting = np.minimum(posting, end - 1)
        block = index.block[posting]
        is_candidate = (
            np.add.reduceat(index.block_max[block] * contributes, starts) >= threshold
        )

        on_pivot = is_candidate[group] & (
            index.keys[posting] == term * index.n_items + pivot
        )
        score = np.bincount(
            group[on_pivot], index.impacts[posting[on_pivot]], len(starts)
        )
        hit_starts = starts[score >= threshold]
        hits.append((query[hit_starts], pivot[hit_starts], score[score >= threshold]))

        # The upper bound cannot increase until a block ends or another posting list contributes.
        boundary = np.where(contributes, index.block_last[block] + 1, index.n_items)
        boundary = np.minimum.reduceat(np.where(item > pivot, item, boundary), starts)
        target = np.where(is_candidate, pivot[starts] + 1, boundary)[group]
        cursor = np.searchsorted(
            index.keys, term * index.n_items + np.maximum(target, item)
        )
        query, term, cursor = (x[cursor < end] for x in (query, term, cursor))
    return tuple(map(np.concatenate, zip(*hits)))


def _group_cursors_by_query(query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each query's cursors and the group index of each cursor."""
    is_start = np.diff(query, prepend=-1) != 0
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1
