"""Tests comparing context mixing and the unigram baseline with reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SAMPLE_DIR,
    make_documents_df,
    generate_text,
    sample_rows,
    split_text,
)
from wattahead.llm import context_mixing, jobs, unigrams
from wattahead.llm.context_mixing import MixingConfig, fit_mixing, score_mixing

SMALL_CONFIG = MixingConfig(
    table_bits=18, shard_grams=4000, step_bytes=16, text_rate=0.01
)
TRAINING_ROWS = [
    (n, generate_text(n, 60, "abcde")) for n in range(30)
] + EDGE_CASE_ROWS[:7]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing(make_documents_df(spark, TRAINING_ROWS), SMALL_CONFIG)


def make_unigram_scorer(training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_text(text, lower=True), None]
    )
    total = counts.total()

    def score(text):
        token_counts = [
            counts[token] for token in [*split_text(text, lower=True), None]
        ]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, log_prob

    return score


def reference_ngrams(text):
    data = b"\xff" * 5 + (text or "").encode() + b"\xff"
    return [int.from_bytes(data[i : i + 6]) for i in range(len(data) - 5)]


def reference_log10_prob(text, model):
    """Compute the log10 probability, scoring each bit before using it to update the weights."""
    mixer_weights = np.ones(5)
    gradient = np.zeros(5)
    log_prob = 0
    for n_bytes, ngram in enumerate(reference_ngrams(text), 1):
        indices, _ = context_mixing._counter_indices(
            np.array([ngram], np.uint64), model.mixing
        )
        for bit_pos, bit in enumerate(map(int, f"{ngram % 256:08b}")):
            log_odds, confidence = np.divmod(model.opinions[indices[:, bit_pos, 0]], 8)
            logits = (
                model.weights[:, (confidence[2] * 6 + confidence[3]) * 8 + bit_pos]
                * log_odds
                / 256
            )
            bucket = min(max(math.floor(2 * logits.sum() + 24.5), 0), 48)
            logits = np.append(logits, model.corrections[bucket * 8 + bit_pos])
            prob = 1 / (1 + math.exp(-np.clip(mixer_weights @ logits, -15, 15)))
            log_prob += math.log10(prob if bit else 1 - prob)
            gradient += (bit - prob) * logits
        if n_bytes % model.mixing.step_bytes == 0:
            mixer_weights = mixer_weights + np.clip(
                model.mixing.text_rate * gradient, -0.1, 0.1
            )
            gradient = np.zeros(5)
    return log_prob


def test_sample_corpus_unigrams_match_reference_and_mixing_beats_zlib(spark):
    texts = dict(sample_rows())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score = make_unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = jobs.text_likelihoods(spark, SAMPLE_DIR).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        assert row[2:6] == pytest.approx(score(texts[row.doc_id]), rel=1e-9)
    held_out_bytes = "".join(texts[doc_id] for doc_id in held_out_ids).encode()
    encoded_size = -sum(row.score for row in rows if row.held_out) / math.log10(256)
    assert encoded_size < 0.9 * len(zlib.compress(held_out_bytes, 9))


def test_ngrams_are_counted_over_full_texts(spark):
    actual = dict(
        context_mixing.count_ngrams(
            make_documents_df(spark, EDGE_CASE_ROWS), SMALL_CONFIG
        ).collect()
    )
    assert actual == Counter(
        ngram for _, text in EDGE_CASE_ROWS for ngram in reference_ngrams(text)
    )


def test_counters_match_corpus_bit_counts(spark):
    ngrams = np.array(
        [ngram for _, text in EDGE_CASE_ROWS for ngram in reference_ngrams(text)],
        np.uint64,
    )
    expected = np.zeros((2**SMALL_CONFIG.table_bits, 2))
    np.add.at(expected, context_mixing._counter_indices(ngrams, SMALL_CONFIG), 1)
    ngram_counts = context_mixing.count_ngrams(
        make_documents_df(spark, EDGE_CASE_ROWS), SMALL_CONFIG
    ).repartition(3)
    actual = context_mixing._COUNT_LEVELS[
        context_mixing._build_counters(ngram_counts, SMALL_CONFIG)
    ]
    np.testing.assert_array_equal(actual[expected <= 32], expected[expected <= 32])
    np.testing.assert_allclose(actual, expected, rtol=0.07)


def test_counter_table_grows_with_corpus_up_to_max_size(spark, caplog):
    small_docs, large_docs = (
        make_documents_df(spark, [(n, generate_text(n, 200)) for n in range(size)])
        for size in (8, 80)
    )
    small_model = fit_mixing(small_docs)
    large_model = fit_mixing(large_docs)
    assert (
        len(large_model.opinions) >= 4 * len(small_model.opinions)
        and "crowd" not in caplog.text
    )
    capped_model = fit_mixing(large_docs, MixingConfig(max_table_bits=14))
    assert capped_model.opinions.nbytes == 2 * 2**14 and "crowd" in caplog.text
    unseen_docs = make_documents_df(spark, [(1, generate_text(999, 2000))])
    assert (
        score_mixing(unseen_docs, large_model).first().score
        > score_mixing(unseen_docs, capped_model).first().score
    )


def test_scores_match_bitwise_reference(spark, model):
    rows = score_mixing(
        make_documents_df(spark, EDGE_CASE_ROWS + TRAINING_ROWS[:1]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        -math.inf < row.score < 0 for row in rows
    )
    for row in (row for row in rows if len(row.text or "") < 500):
        assert row.score == pytest.approx(
            reference_log10_prob(row.text, model), rel=1e-3
        )
        n_bits = -row.score / math.log10(2)
        assert row.bits_per_byte == pytest.approx(
            n_bits / len(reference_ngrams(row.text))
        )


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = np.arange(256, dtype=np.uint64) + (int.from_bytes(b"ab cd") << 8)
    log_odds = context_mixing._true_bit_log_odds(ngrams, *model[1:], model.mixing)[
        :-1
    ].sum(axis=2)
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_online_adaptation_lowers_bits_per_byte_on_out_of_domain_text(spark, model):
    docs = make_documents_df(
        spark,
        [(1, generate_text(99, 300, "abcde")), (2, generate_text(99, 300, "abxyz"))],
    )
    frozen_model = model._replace(mixing=MixingConfig(table_bits=18, text_rate=0))
    (in_domain, out_of_domain), (_, unadapted) = (
        [
            row.bits_per_byte
            for row in score_mixing(docs, variant).orderBy("doc_id").collect()
        ]
        for variant in (model, frozen_model)
    )
    assert in_domain < out_of_domain < unadapted


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_mixing(
        make_documents_df(spark, TRAINING_ROWS[::-1]).repartition(5), SMALL_CONFIG
    )
    for params, refitted_params in zip(model[1:], refitted[1:]):
        np.testing.assert_allclose(params, refitted_params, rtol=1e-6)


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[2:], []], ids=["odd", "empty"])
def test_rare_token_join_matches_reference_scores(spark, training):
    counts = unigrams.count_tokens(make_documents_df(spark, training))
    rows = unigrams.score_unigrams(
        make_documents_df(spark, EDGE_CASE_ROWS), counts, common_tokens=5
    ).collect()
    score = make_unigram_scorer(text for _, text in training)
    expected = sorted(score(text) for _, text in EDGE_CASE_ROWS)
    np.testing.assert_allclose(sorted(row[-4:] for row in rows), expected, rtol=1e-9)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_model_without_training_data_scores_eight_bits_per_byte(spark):
    empty_model = fit_mixing(make_documents_df(spark, []), SMALL_CONFIG)
    assert score_mixing(make_documents_df(spark, []), empty_model).collect() == []
    scored = score_mixing(
        spark.createDataFrame(pa.table({"text": ["any"]})), empty_model
    )
    assert scored.first().bits_per_byte == pytest.approx(8, rel=1e-4)
