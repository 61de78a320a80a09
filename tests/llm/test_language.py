"""Tests for language identification: codewords, held-out accuracy, ambiguity and edge cases."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SAMPLE_DIR,
    make_documents_df,
    generate_text,
)
from wattahead.llm import jobs, language
from wattahead.llm.tables import read_table

LETTERS = "aeiost aoukmp eiyzxw αβγδεο абвгде äöüßnr fjqvuo 日本語文字"
ALPHABETS = dict(zip("abcdefgh", LETTERS.split()))


@pytest.fixture(scope="module")
def model(spark):
    """A model trained on eight synthetic languages, with the first as the majority class."""
    labels = [*ALPHABETS] * 6 + ["a"] * 150
    rows = [
        (i, generate_text(i, 150, ALPHABETS[lang])) for i, lang in enumerate(labels)
    ]
    docs = make_documents_df(
        spark, rows + EDGE_CASE_ROWS[:4], lang=labels + ["zz", "zz", "zz", None]
    )
    return language.fit_languages(docs, texts_per_language=12)


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (8, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = language.build_codewords(languages)
    pairwise_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert pairwise_distances.min() >= distance and np.ptp(codewords, axis=0).all()


def test_held_out_documents_are_identified(spark):
    labels = read_table(spark, SAMPLE_DIR, "documents").select("doc_id", "lang")
    rows = jobs.languages(spark, SAMPLE_DIR).join(labels, "doc_id").collect()
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert (
        len(rows) == 1000
        and 150 < len(held_out_correct) < 250
        and np.mean(held_out_correct) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("broken_bits", [0, 3])
def test_decodes_unseen_texts_despite_flipped_bits(spark, model, broken_bits):
    weights = model.weights.copy()
    weights[:broken_bits] *= -1
    rows = [
        (i, generate_text(900 + i, 30, alphabet))
        for i, alphabet in enumerate(ALPHABETS.values())
    ]
    predictions = language.identify_languages(
        make_documents_df(spark, rows), model._replace(weights=weights)
    )
    assert [
        (r.lang_pred, r.ambiguous) for r in predictions.orderBy("doc_id").collect()
    ] == [(lang, False) for lang in ALPHABETS]


def test_handles_edge_cases_and_unknown_script(spark, model):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (99, "שלום עולם")])
    rows = language.identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and model.languages == [*ALPHABETS]
    for row in rows:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred != "und") == (
            row.score > 0
        ) == has_letter and row.computed == "mine"
        assert row.ambiguous or has_letter and row.doc_id != 99


def test_model_without_training_data_predicts_undetermined(spark):
    empty_docs = make_documents_df(spark, [], lang=[])
    model = language.fit_languages(empty_docs)
    assert language.identify_languages(empty_docs, model).collect() == []
    predictions = language.identify_languages(
        make_documents_df(spark, [(1, "a")]), model
    )
    assert predictions.first().lang_pred == "und"
