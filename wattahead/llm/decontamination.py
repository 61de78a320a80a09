"""Detect benchmark contamination in training text using BM25 retrieval and word overlap checks.

Spark builds an inverted index of the benchmark items. The index terms are word bigrams, which
unlike unigrams distinguish a quotation from text on the same topic. Each passage of each document
is used as a query. Matching ignores case, punctuation and line breaks.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattahead.llm.batches import (
    EncodedWords,
    as_list,
    bounds,
    number,
    segment_ids,
    split_words,
    from_utf8_buffers,
    apply_text_udf,
    to_utf8_buffers,
)
from wattahead.llm.columns import unique_column_name, unpack_row
from wattahead.llm.tables import text_or_empty
from wattahead.llm.wand import InvertedIndex, build_inverted_index, retrieve
from wattahead.operators.joins import skew_join_summary
from wattahead.session import materialize

LEAKS_SCHEMA = """array<struct<item_id: long, bm25: double, question_overlap: double,
    answer_overlap: double, longest_run: int>>"""

_ASCII_FOLDING = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_ANSWER_MARKER_PATTERN = r"(?i)\b(?:answer|solution)\s*:"
_AFTER_LAST_QUESTION = r"(?<=\?)\s+(?=[^?]*+$)"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a text leaks a benchmark item.

    An item is leaked if the text contains ``run_words`` consecutive words from it, or if matching
    n-grams of ``match_words`` words cover at least ``min_overlap`` of its question or answer and
    at least ``min_words`` words in total. The retrieval threshold is therefore the minimum of the
    score of the item's lowest-scoring run, the score of the lowest-scoring bigrams that give that
    coverage, and ``min_score`` times the item's total score. ``k1`` and ``b`` are BM25 parameters.
    """

    passage_words: int = 96
    min_score: float = 0.3
    run_words: int = 13
    match_words: int = 3
    min_overlap: float = 0.6
    min_words: int = 7
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self):
        if not 2 <= self.run_words <= self.passage_words // 2:
            raise ValueError("run_words must be from 2 to half of passage_words")


class _InvertedIndex(NamedTuple):
    """An index shard: item words encoded with ``vocabulary``, and postings for bigram ``pairs``."""

    item_ids: list
    questions: list[list[int]]
    answers: list[list[int]]
    thresholds: np.ndarray
    vocabulary: dict[str, int]
    pairs: pd.Index
    postings: tuple


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` at "Answer:", or else after the last "?".

    If neither delimiter is present, the whole text is treated as the question.
    """
    delimiter = F.when(
        F.col("text").rlike(_ANSWER_MARKER_PATTERN), _ANSWER_MARKER_PATTERN
    ).otherwise(_AFTER_LAST_QUESTION)
    parts = F.split("text", delimiter, 2)
    return benchmark.select(
        "item_id", F.get(parts, 0).alias("question"), F.get(parts, 1).alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = 8 << 20,
    output: str = "leaks",
) -> DataFrame:
    """Add a column of each text's leaked items, sorted by ``item_id``; see ``LEAKS_SCHEMA``.

    ``items`` has nullable ``item_id``, ``question`` and ``answer`` columns and is deduplicated.
    Items under ``min_words`` words are too short to distinguish from chance matches. The overlap
    of a missing question or answer is null. A null text has no leaks.

    The index is broadcast in shards of about ``shard_bytes`` of item text, with BM25 statistics
    computed over all items. With a single shard, documents are not shuffled. Each additional shard
    requires another scan of the texts, and the results are merged back in a single join.
    """
    items = materialize(_tokenize_items(items))
    stats = items.agg(F.count("*"), F.avg(F.size("words") - 1), F.sum("bytes")).first()
    n_items, mean_terms, n_bytes = (value or 0 for value in stats)
    n_shards = n_bytes // shard_bytes + 1
    weighted_items = _add_bm25_weights(items, n_items, mean_terms, config)

    def search_shard(shard: int) -> Column:
        shard_items = weighted_items.where(
            F.pmod(F.xxhash64("item"), n_shards) == shard
        )
        return _search_index(docs, _load(shard_items.toArrow()), config)

    if n_shards == 1:
        return docs.withColumn(output, F.sort_array(search_shard(0)))
    join_key, extra_col = (
        unique_column_name(docs, f"{output}_{name}") for name in ("key", "more")
    )
    keyed_docs = docs.withColumn(join_key, F.md5(text_or_empty()))
    shard_results = [
        keyed_docs.select(join_key, F.explode(search_shard(shard)).alias(extra_col))
        for shard in range(1, n_shards)
    ]
    extra_leaks = reduce(DataFrame.union, map(materialize, shard_results))
    leaks_by_key = extra_leaks.groupBy(join_key).agg(
        F.collect_set(extra_col).alias(extra_col)
    )
    packed_docs = keyed_docs.select(join_key, "text", F.struct("*").alias("row"))
    leaks = F.concat(
        search_shard(0), F.coalesce(extra_col, F.array().cast(LEAKS_SCHEMA))
    )
    joined = skew_join_summary(packed_docs, leaks_by_key, [join_key], "left")
    return unpack_row(joined, **{output: F.sort_array(leaks)}).drop(join_key)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving the others unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, items, config, output=leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def split_normalized_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase alphanumeric words, splitting unspaced scripts by character."""
    data, offsets = to_utf8_buffers(texts)
    raw_words = split_words(
        from_utf8_buffers(data.tobytes().translate(_ASCII_FOLDING), offsets)
    )
    # Only the few distinct non-ASCII words need the slower Unicode handling.
    is_non_ascii = pc.invert(pc.string_is_ascii(raw_words.distinct))
    non_ascii = pc.replace_substring(
        pc.utf8_lower(raw_words.distinct.filter(is_non_ascii)), "ß", "ss"
    )
    non_ascii = pc.replace_substring_regex(
        non_ascii, rf"({_UNSPACED_SCRIPT_PATTERN})|[^\pL\pM\pN]", r" \1 "
    )
    parts = split_words(
        pc.replace_with_mask(raw_words.distinct, is_non_ascii, non_ascii)
    )
    code_lists = pa.LargeListArray.from_arrays(parts.offsets, parts.codes).take(
        raw_words.codes
    )
    return EncodedWords(
        code_lists.flatten().to_numpy(),
        parts.distinct,
        code_lists.offsets.to_numpy()[raw_words.offsets],
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize, deduplicate and number items, concatenating question and answer into ``words``."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts.fill_null(""))
        return pa.ListArray.from_arrays(
            words.offsets, words.distinct.cast("str").take(words.codes)
        )

    tokenized = items.select(
        F.col("item_id").cast("long"),
        tokenize(F.col("question").cast("string")).alias("question"),
        tokenize(F.col("answer").cast("string")).alias("answer"),
    ).distinct()
    words = F.concat("question", "answer")
    return tokenized.where(F.size(words) > 1).select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.size("question").alias("question_words"),
        words.alias("words"),
        F.octet_length(F.array_join(words, " ")).alias("bytes"),
    )


def _add_bm25_weights(
    items: DataFrame, n_items: int, mean_terms: float, config: MatchConfig
) -> DataFrame:
    """Add each item's retrieval ``threshold`` and its BM25 term ``impacts`` in position order."""
    n_terms = F.size("words") - 1
    bigrams = F.arrays_zip(F.slice("words", 1, n_terms), F.slice("words", 2, n_terms))
    terms = items.select(
        "item",
        "question_words",
        n_terms.alias("n_terms"),
        F.posexplode(bigrams).alias("at", "term"),
    )
    doc_freqs = terms.groupBy("term").agg(F.count_distinct("item").alias("n_holders"))
    terms = skew_join_summary(terms, doc_freqs, ["term"]).repartition("item")
    terms = terms.withColumn(
        "repeats", F.count("*").over(Window.partitionBy("item", "term"))
    )

    idf = F.log1p((n_items - F.col("n_holders") + 0.5) / (F.col("n_holders") + 0.5))
    length_norm = config.k1 * (1 - config.b + config.b * F.col("n_terms") / mean_terms)
    impact = idf * F.col("repeats") * (config.k1 + 1) / (F.col("repeats") + length_norm)
    # A query counts each term once, so divide the term's impact evenly among its occurrences.
    occurrence_score = impact / F.col("repeats")
    run_window = (
        Window.partitionBy("item").orderBy("at").rowsBetween(2 - config.run_words, 0)
    )
    run_score = F.when(
        F.col("at") >= config.run_words - 2, F.sum(occurrence_score).over(run_window)
    )
    scored_terms = terms.withColumns(
        {"impact": impact, "share": occurrence_score, "run_score": run_score}
    )

    @F.udf("double", useArrow=True)
    def overlap_threshold(bigram_scores, question_words):
        return _retrieval_threshold(list(bigram_scores), int(question_words), config)

    sorted_terms = F.sort_array(F.collect_list(F.struct("at", "impact", "share")))
    item_scores = scored_terms.groupBy("item").agg(
        F.least(config.min_score * F.sum("share"), F.min("run_score")).alias(
            "threshold"
        ),
        sorted_terms["impact"].alias("impacts"),
        sorted_terms["share"].alias("shares"),
    )
    threshold = F.least("threshold", overlap_threshold("shares", "question_words"))
    return (
        items.join(item_scores, "item")
        .withColumn("threshold", threshold)
        .drop("shares")
    )


def _retrieval_threshold(
    bigram_scores: list[float], question_words: int, config: MatchConfig
) -> float:
    """Return a lower bound on the best passage score for any overlap ``_verify_leak`` accepts.

    ``bigram_scores`` covers the whole item, whose first ``question_words`` words are the question.
    """
    question_scores = _min_scores_by_coverage(bigram_scores, question_words, config)
    answer_scores = _min_scores_by_coverage(
        bigram_scores[question_words:], len(bigram_scores) + 1 - question_words, config
    )
    threshold = np.inf
    for part_scores, other_scores in (
        (question_scores, answer_scores),
        (answer_scores, question_scores),
    ):
        for n_covered in range(1, len(part_scores)):
            n_missing = max(config.min_words - n_covered, 0)
            if n_covered / (
                len(part_scores) - 1
            ) >= config.min_overlap and n_missing < len(other_scores):
                threshold = min(
                    threshold, max(part_scores[n_covered], other_scores[n_missing])
                )
    # The minimum bigram score is already low enough to retrieve every passage sharing a bigram.
    return float(max(threshold, min(bigram_scores)))


def _min_scores_by_coverage(
    bigram_scores: list[float], n_words: int, config: MatchConfig
) -> np.ndarray:
    """For each n, lower-bound the best passage score when runs cover n of the first ``n_words``."""
    ngram_size = min(config.match_words, n_words)
    stride = config.passage_words // 2
    # Minimum scores indexed by words covered: ``ending_scores`` requires a run ending at the
    # current position, while ``recent_scores`` allows any runs up to each recent position.
    ending_scores = np.full(n_words + 1, np.inf)
    recent_scores = deque(
        [np.r_[0.0, ending_scores[1:]]] * max(ngram_size, 1), max(ngram_size, 1)
    )
    for end in range(max(ngram_size, 1), n_words + 1):
        new_run_scores = np.r_[
            [np.inf] * ngram_size, recent_scores[0][:-ngram_size]
        ] + sum(bigram_scores[end - ngram_size : end - 1])
        extended_scores = np.r_[np.inf, ending_scores[:-1]] + (
            bigram_scores[end - 2] if end > 1 else 0
        )
        ending_scores = np.minimum(new_run_scores, extended_scores)
        recent_scores.append(np.minimum(recent_scores[-1], ending_scores))
    # The bigrams of a long quotation are spread across at most this many passages.
    max_passages = 1 + max(n_words + stride - 3, 0) // (2 * stride)
    return np.minimum.accumulate(recent_scores[-1][::-1])[::-1] / max_passages


def _load(items: pa.Table) -> _InvertedIndex:
    """Build the in-memory index, normalizing impacts so that every item's threshold is 1."""
    word_lists = items["words"].combine_chunks()
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    offsets = bounds(word_lists.value_lengths())
    item_indices = segment_ids(offsets)
    thresholds = items["threshold"].to_numpy()
    starts = np.flatnonzero(item_indices[1:] == item_indices[:-1])
    bigrams = codes[starts] * len(words.dictionary) + codes[starts + 1]
    unique_bigrams, term_ids = np.unique(bigrams, return_inverse=True)
    item_indices = item_indices[starts]
    normalized_impacts = (
        items["impacts"].combine_chunks().flatten().to_numpy()
        / thresholds[item_indices]
    )
    _, unique_indices = np.unique(
        term_ids * len(items) + item_indices, return_index=True
    )
    answer_starts = offsets[:-1] + items["question_words"].to_numpy()
    return _InvertedIndex(
        items["item_id"].to_pylist(),
        [codes[start:end].tolist() for start, end in zip(offsets, answer_starts)],
        [codes[start:end].tolist() for start, end in zip(answer_starts, offsets[1:])],
        thresholds,
        {word: code for code, word in enumerate(as_list(words.dictionary))},
        pd.Index(unique_bigrams),
        tuple(
            build_inverted_index(
                term_ids[unique_indices],
                item_indices[unique_indices],
                normalized_impacts[unique_indices],
            )
        ),
    )


def _search_index(
    docs: DataFrame, index: _InvertedIndex, config: MatchConfig
) -> Column:
    index_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(index))

    def search_batch(texts: pa.Array) -> dict:
        index = _InvertedIndex(*index_broadcast.value)
        words = split_normalized_words(texts)
        vocab_codes = [
            index.vocabulary.get(word, -1) for word in as_list(words.distinct)
        ]
        codes = np.array(vocab_codes, np.int64)[words.codes]
        leaks = [[] for _ in texts]
        for row, item, score, context in _retrieve_candidates(
            codes, words.offsets, index, config
        ):
            if overlap := _verify_leak(
                context, index.questions[item], index.answers[item], config
            ):
                leaks[row].append(
                    (index.item_ids[item], score * index.thresholds[item], *overlap)
                )
        return {"leaks": leaks}

    return apply_text_udf(search_batch, f"leaks {LEAKS_SCHEMA}")["leaks"]


def _retrieve_candidates(
    codes: np.ndarray, offsets: np.ndarray, index: _InvertedIndex, config: MatchConfig
) -> Iterator[tuple[int, int, float, list[int]]]:
    """Yield the text index, item index, best passage score and context words of each candidate.

    Passages overlap by half, so any run of up to half a passage is fully contained in one.
    """
    row_ids = segment_ids(offsets)
    stride = config.passage_words // 2
    positions = np.flatnonzero(
        (codes[1:] >= 0) & (codes[:-1] >= 0) & (row_ids[1:] == row_ids[:-1])
    )
    bigrams = codes[positions] * len(index.vocabulary) + codes[positions + 1]
    term_ids = index.pairs.get_indexer(bigrams)
    positions = positions[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    # A passage's id is the position of its first word.
    stride_starts = positions - (positions - offsets[row_ids[positions]]) % stride
    passage_ids = np.concatenate(
        [stride_starts, np.maximum(stride_starts - stride, offsets[row_ids[positions]])]
    )
    _, query_keys = number(passage_ids * len(index.pairs) + np.tile(term_ids, 2))
    hits = retrieve(
        InvertedIndex(*index.postings),
        *np.divmod(query_keys, max(len(index.pairs), 1)),
        1.0,
    )

    candidates = {}
    for start, item, score in zip(*hits):
        candidates.setdefault((row_ids[start], item), []).append((start, score))
    for (row, item), passages in candidates.items():
        margin = len(index.questions[item]) + len(index.answers[item])
        context, prev_end = [], offsets[row]
        for start, _ in sorted(passages):
            end = min(start + config.passage_words + margin, offsets[row + 1])
            context += [-1] * int(start - margin > prev_end)
            context += codes[max(start - margin, prev_end) : end].tolist()
            prev_end = end
        yield row, item, max(score for _, score in passages), context


def _verify_leak(
    words: list[int], question: list[int], answer: list[int], config: MatchConfig
) -> tuple | None:
    """Return the question overlap, answer overlap and longest match length, or None if no leak."""
    covered_counts = [
        _count_covered_words(words, part, config.match_words)
        for part in (question, answer)
    ]
    overlaps = [
        n / len(part) if part else None
        for n, part in zip(covered_counts, (question, answer))
    ]
    longest_run = (
        SequenceMatcher(None, words, question + answer, False).find_longest_match().size
    )
    meets_min_overlap = max(overlap or 0 for overlap in overlaps) >= config.min_overlap
    if (
        longest_run >= config.run_words
        or meets_min_overlap
        and sum(covered_counts) >= config.min_words
    ):
        return *overlaps, longest_run
    return None


def _count_covered_words(words: list[int], target: list[int], ngram_size: int) -> int:
    """Count the words in ``target`` covered by n-grams that also occur in ``words``.

    A target shorter than ``ngram_size`` is treated as a single n-gram.
    """
    ngram_size = min(ngram_size, len(target))
    text_ngrams = set(zip(*(words[offset:] for offset in range(ngram_size))))
    target_ngrams = enumerate(zip(*(target[offset:] for offset in range(ngram_size))))
    return len(
        {
            start + offset
            for start, ngram in target_ngrams
            if ngram in text_ngrams
            for offset in range(ngram_size)
        }
    )
