"""Tests for secret scanning: candidates, features and random forest accuracy on held-out findings.

All credentials in this file are fake.
"""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_text,
)
from wattahead.llm import secrets

WORDS = [
    "account",
    "billing",
    "customer",
    "handler",
    "manager",
    "request",
    "service",
    "user",
]


def make_candidate_docs(spark, start_id, count):
    """Build documents with one candidate each, which is a secret when ``doc_id % 5 < 2``."""
    rows, paths = [], []
    for doc_id in range(start_id, start_id + count):
        rng = random.Random(doc_id)
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        lines = [
            f'api_key = "{token}"',
            f'token = "{rng.randbytes(20).hex()}"',
            f'commit = "{rng.randbytes(20).hex()}"',
            f'api_key = "{"".join(map(str.title, rng.sample(WORDS, 4)))}"',
            f'api_key = "{token}"',
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)} {lines[doc_id % 5]} {generate_text(-doc_id, 9)}",
            )
        )
        paths.append(
            "tests/fixtures.py" if doc_id % 5 == 4 else rng.choice(["src/app.py", None])
        )
    return make_documents_df(spark, rows, file=paths)


@pytest.fixture(scope="module")
def model(spark):
    candidates = secrets.find_candidates(make_candidate_docs(spark, 0, 300), "file")
    label = F.when(F.col("doc_id") > 9, F.col("doc_id") % 5 < 2)
    return secrets.fit_secrets(
        candidates.withColumn("is_secret", label), WORDS, trees=15, depth=6
    )


def test_scan_rejects_false_positives_without_python_udfs(spark, model):
    scan = secrets.scan_secrets(make_candidate_docs(spark, 1000, 200), model, "file")
    rows = scan.collect()
    assert (
        len(rows) == 200
        and sum(row.is_secret != (row.doc_id % 5 < 2) for row in rows) <= 2
    )
    assert not re.search("Python|Arrow|Pandas|UDF", get_executed_plan(scan))


def test_redaction_replaces_only_flagged_secrets(spark, model):
    token, commit = (random.Random(seed).randbytes(20).hex() for seed in (1, 2))
    text = f'😀 token = "{token}" {generate_text(1, 20)} commit = "{commit}" {generate_text(2, 20)} '
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9]
    docs = make_documents_df(spark, [*clean_rows, (None, text * 2), (None, text * 2)])
    redacted = secrets.redact_secrets(docs, model)
    actual = Counter(
        (row.doc_id, row.redacted_text, row.n_secrets) for row in redacted.collect()
    )
    masked_row = (None, text.replace(token, "[SECRET]") * 2, 2)
    assert actual == Counter(
        [masked_row, masked_row, *[(*row, 0) for row in clean_rows]]
    )
    assert secrets.scan_secrets(docs, model).where("is_secret").count() == 4
    assert redacted.columns == [*docs.columns, "n_secrets", "redacted_text"]
    assert not re.search("Python|Arrow|Pandas|UDF|Join", get_executed_plan(redacted))
    assert secrets.redact_secrets(make_documents_df(spark, []), model).collect() == []


def test_candidates_have_exact_offsets(spark):
    values = [
        "hunter2!",
        "s3cr3t",
        "A" * 16,
        "a" * 16 + "." + "b" * 16,
        "bWFkZSB1cCBmb3IgdGVzdA==",
    ]
    text = "😀 Password: '{}', db://app:{}@host é {} short=abcdefg {}. key={}".format(
        *values
    )
    rows = secrets.find_candidates(make_documents_df(spark, [(1, text)])).collect()
    assert (
        [text[row.start : row.end] for row in rows]
        == [row.candidate for row in rows]
        == values
    )
    assert all(row.before + row.candidate + row.after in text for row in rows)


def test_features_match_hand_computed_values(spark):
    finding = spark.sql(
        "SELECT 'userService42' candidate, 'Key: ' before, NULL after, 'a.md' path"
    )
    features = finding.withColumns(secrets.candidate_features([*WORDS, "use"])).first()
    assert (features.length, features.dictionary_coverage) == (13, 11 / 13)
    assert (features.case_transitions, features.letter_digit_transitions) == (
        2 / 13,
        1 / 13,
    )
    assert (
        features.follows_secret_word
        == features.in_sample_path
        == 1 - features.is_quoted
        == 1
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs = make_documents_df(
        spark, [(1, "Pear pear PEAR an an an an été été été plum apple"), (2, None)]
    )
    assert secrets.common_words(docs, 2) == ["pear", "apple"]


def test_scan_handles_edge_cases_and_empty_input(spark, model):
    secret_rows = [(None, 'token = "0f3a9c1b7e5d2468ace013579bdf02468ace1357"')] * 2
    rows = secrets.scan_secrets(
        make_documents_df(spark, EDGE_CASE_ROWS + secret_rows), model
    ).collect()
    actual = Counter((row.doc_id, row.start, row.end) for row in rows)
    assert actual == {(9, 0, 50_000): 1, (None, 9, 49): 2}
    assert secrets.scan_secrets(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "verdict, flagged", [(None, True), (True, True), (False, False)]
)
def test_fit_handles_unlabeled_or_single_class_findings(spark, verdict, flagged):
    docs = make_candidate_docs(spark, 0, 5)
    findings = secrets.find_candidates(docs).withColumn(
        "is_secret", F.lit(verdict).cast("boolean")
    )
    scan = secrets.scan_secrets(docs, secrets.fit_secrets(findings, [], trees=3))
    assert [row.is_secret for row in scan.collect()] == [flagged] * 5
