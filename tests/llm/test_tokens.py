"""Tests that cached encoding matches the tokenizer and token ids round-trip through ORC."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SAMPLE_DIR,
    make_documents_df,
    encode_text,
    get_executed_plan,
    generate_text,
    sample_rows,
    tokenizer,
)
from wattahead.llm import __main__ as command_line
from wattahead.llm import token_store, tokens

TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,!'×é日😀7\x1c\x85\xa0\u2003\u3000\u1680",
    "the",
    "'s",
    "Éa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return tokenizer(request.param), tokens.CachedEncoder(
        tokenizer(request.param).to_str()
    )


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_cached_encoder_matches_tokenizer(encoders, texts):
    reference, cached = encoders
    ids, offsets = cached.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sample_corpus_round_trips_in_order(spark, out_dir, monkeypatch):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows()):
        ids = np.array([*encode_text(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["stored_tokens", SAMPLE_DIR, out_dir])
    result = spark.read.parquet(f"{out_dir}/stored_tokens/result")
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_have_contiguous_offsets_across_shards(spark, out_dir, rows):
    token_store.write_tokens(make_documents_df(spark, rows), out_dir, shards=4)
    stored_rows = token_store.read_tokens(spark, out_dir).orderBy("start").collect()
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets
    sort_keys = [-99 if row.doc_id is None else row.doc_id for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    actual = Counter((row.doc_id, *row.token_ids) for row in stored_rows)
    assert actual == Counter((doc_id, *encode_text(text), 0) for doc_id, text in rows)


def test_orc_stripes_are_splittable_and_indexes_skip_rows(spark, out_dir):
    docs = make_documents_df(
        spark, [(2 * n, generate_text(n, 20)) for n in range(4000)]
    )
    layout = token_store.StorageLayout(
        stripe_bytes=64 << 10, index_rows=1000, bloom_error=1e-6
    )
    token_store.write_tokens(docs, out_dir, layout=layout, shards=1)
    (path,) = Path(out_dir, "tokens").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes > 1 and (
        orc_file.file_version,
        orc_file.row_index_stride,
    ) == ("0.12", 1000)

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    stored = session.read.orc(str(path))
    assert stored.selectExpr("spark_partition_id()").distinct().count() > 1

    def count_scanned_rows(doc_id):
        lookup = stored.filter(f"doc_id = {doc_id}")
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd-numbered id is absent but within the min/max range, so only the Bloom filter skips it.
    assert 0 < count_scanned_rows(5002) <= 1000 and count_scanned_rows(5003) == 0
    result = token_store.read_tokens(spark, out_dir, [6, 5002])
    assert "In(doc_id" in get_executed_plan(result) and result.count() == 2
