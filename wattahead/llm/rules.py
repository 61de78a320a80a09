"""Quality filtering with fixed thresholds on text statistics, followed by an isolation forest."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.llm.batches import (
    EncodedWords,
    number,
    segment_ids,
    segment_sums,
    split_words,
    apply_text_udf,
    to_utf8_buffers,
)
from wattahead.llm.isolation import fit_isolation_forest
from wattahead.llm.tables import quality_labels, text_or_empty
from wattahead.llm.top import sample_by_hash
from wattahead.operators.joins import skew_join_summary
from wattahead.session import materialize

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_plain_words",
)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class RuleConfig:
    """Rule thresholds and forest settings. Training uses at most ``trees * rows_per_tree`` rows."""

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 128
    rows_per_tree: int = 256
    seed: int = 42


def text_statistics() -> Column:
    """Compute the ``STATISTICS`` of the ``text`` column, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` those in ``SYMBOLS``. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words in trigrams that occur more than once. A plain word contains only letters.
    """
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def apply_rules(
    docs: DataFrame, labels: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``anomaly`` and ``kept`` per row.

    A text fails the base rules if it is too short (null counts as empty) or too repetitive. The
    forest is trained on a sample of the remaining texts whose ``quality`` is 1 in ``labels``, so
    that common low-quality text is not learned as normal. Texts are kept if their anomaly score is
    at most ``anomaly_limit``, the threshold that best matches all labels; without negative labels
    there is no limit. Rows with null or duplicate ids are scored like any other, multiple labels
    for an id are averaged, and other columns are ignored.
    """
    text_hash = F.xxhash64(text_or_empty()).alias("draw")
    stats = text_statistics().alias("counts")
    doc_stats = docs.select("doc_id", text_hash, stats).select(
        "doc_id", "draw", "counts.*"
    )
    base_failed = (F.col("n_words") < config.min_words) | (
        100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col("n_words")
    )
    doc_stats = materialize(doc_stats).withColumn("base_failed", base_failed)
    labelled = skew_join_summary(
        doc_stats.filter(~base_failed), quality_labels(labels), ["doc_id"]
    )

    deduplicated = labelled.groupBy("draw", *STATISTICS).agg(
        F.avg("label").alias("label")
    )
    positives = deduplicated.filter(F.col("label") >= 0.5)
    sample = sample_by_hash(positives, "draw", config.trees * config.rows_per_tree)
    sample = sample.select(_ratio_features()).toArrow()
    forest = fit_isolation_forest(
        _to_matrix(sample.columns), config.trees, config.rows_per_tree, config.seed
    )

    @F.arrow_udf("double")
    def score_anomaly(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_to_matrix(ratios.flatten())))

    score = score_anomaly(F.struct(*_ratio_features()))
    threshold = _calibrate_threshold(labelled.select(score.alias("anomaly"), "label"))
    scored = doc_stats.drop("draw").withColumn("anomaly", score)
    return scored.select(
        "doc_id",
        *STATISTICS[:5],
        "base_failed",
        (~F.col("base_failed") & (F.col("anomaly") <= threshold)).alias("kept"),
        "anomaly",
        F.lit(threshold).alias("anomaly_limit"),
        *STATISTICS[5:],
    )


def flag_repeated_words(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    codes = words.codes
    vocab_size = len(words.distinct)
    text_ids = segment_ids(words.offsets)
    bigram_ids, _ = number(
        number(text_ids * vocab_size + codes)[0][:-1] * vocab_size + codes[1:]
    )
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_ids, _ = number(bigram_ids[starts] * vocab_size + codes[starts + 2])
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeated = np.zeros(len(codes), bool)
    repeated[starts] = repeated[starts + 1] = repeated[starts + 2] = True
    return repeated


def _compute_statistics(texts: pa.Array) -> dict:
    words = split_words(texts)

    def sum_by_text(word_values: pa.Array) -> np.ndarray:
        return segment_sums(np.asarray(word_values)[words.codes], words.offsets)

    def count_chars_excluding(pattern: str) -> pa.Array:
        return pc.utf8_length(pc.replace_substring_regex(words.distinct, pattern, ""))

    word_bytes, byte_offsets = to_utf8_buffers(words.distinct)
    n_chars = pc.utf8_length(words.distinct)
    n_letters = count_chars_excluding(r"[^\pL\pM]+")

    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    line_codes = lines.indices.to_numpy()
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_ltrim_whitespace(lines.dictionary)))[
            line_codes
        ]
        > 0
    )
    text_ids = segment_ids(lines_by_text.offsets.to_numpy())[has_word]
    _, distinct_keys = number(text_ids * len(lines.dictionary) + line_codes[has_word])
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_distinct_lines = np.bincount(
        distinct_keys // len(lines.dictionary), minlength=len(texts)
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_by_text(n_chars),
        "n_symbols": sum_by_text(
            segment_sums(np.isin(word_bytes, list(SYMBOLS)), byte_offsets)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(flag_repeated_words(words), words.offsets),
        "n_lines": n_lines,
        "n_letters": sum_by_text(n_letters),
        "n_capitals": sum_by_text(
            pc.subtract(n_chars, count_chars_excluding(r"\p{Lu}+"))
        ),
        "n_plain_words": sum_by_text(pc.equal(n_letters, n_chars)),
    }


def _ratio_features() -> list[Column]:
    """Return the isolation forest's features, as ratios so they do not scale with text length."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_letters", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_plain_words", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    ]
    return [
        (F.col(num) / F.greatest(denom, F.lit(1))).alias(num) for num, denom in ratios
    ]


def _to_matrix(columns: list) -> np.ndarray:
    return np.stack([np.asarray(column) for column in columns], axis=1)


def _calibrate_threshold(scored: DataFrame) -> float:
    """Find the threshold with the fewest misclassifications from a histogram of labelled scores.

    Ties resolve to the midpoint of the highest contiguous range of optimal thresholds. Return 1 if
    filtering does not improve accuracy.
    """
    score_bin = F.ceil(F.col("anomaly") * _SCORE_BINS).alias("step")
    gains = np.zeros(_SCORE_BINS + 1)
    for index, gain in (
        scored.groupBy(score_bin).agg(F.sum(2 * F.col("label") - 1)).collect()
    ):
        gains[index] = gain
    cumulative_gains = np.cumsum(gains)
    best_bins = np.flatnonzero(cumulative_gains >= cumulative_gains.max() - 1e-6)
    best_range = np.split(best_bins, np.flatnonzero(np.diff(best_bins) > 1) + 1)[-1]
    return (
        1.0
        if best_range[-1] == _SCORE_BINS
        else float(best_range[len(best_range) // 2] / _SCORE_BINS)
    )
