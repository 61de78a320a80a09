"""Tests for publishing, which rejects invalid uploads in full and never writes duplicates."""

import json
import math
from pathlib import Path

import pytest

from tests.support import assert_tables_equal, at, rows, run_sql
from wattahead.plans import publishing, publishing_sql
from wattahead.sources.tables import read_table


def test_new_datasets_have_expected_values_and_unique_ids(spark, data_dir):
    result = publishing.publish_new_datasets(spark, data_dir)
    assert_tables_equal(
        result.drop("dataset_id"), run_sql(data_dir, publishing_sql.NEW_DATASET_VALUES)
    )
    upload_ids, dataset_ids = zip(
        *rows(result.select("upload_id", "dataset_id").distinct())
    )
    assert len(set(upload_ids)) == len(set(dataset_ids)) == len(dataset_ids)
    assert not set(dataset_ids) & {
        None,
        *run_sql(data_dir, "FROM datasets")["dataset_id"].to_pylist(),
    }
