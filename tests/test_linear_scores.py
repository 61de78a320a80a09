"""Tests that linear scoring shuffles features only if a market has too many models for one task."""

import re

import pytest

from tests.support import assert_tables_equal
from wattahead.plans import scoring


def test_scoring_does_not_shuffle_feature_rows(spark, odd_dir, capsys, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scored_df = scoring.score_saved_linear(session, odd_dir)
    scored_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "features#" in columns for columns in exchange_inputs
    )
    monkeypatch.setattr(scoring, "needs_bundles", lambda _: True)
    assert_tables_equal(scored_df, scoring.score_saved_linear(session, odd_dir))
