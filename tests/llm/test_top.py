"""Tests that prefiltering a table does not change its top-k rows."""

from pyspark.sql import functions as F

from wattahead.llm.top import sample_by_hash, top_k_by_count


def test_sample_by_hash_matches_full_sort(spark):
    df = spark.range(20_000).withColumn("draw", F.xxhash64("id"))
    assert sample_by_hash(df, "draw", 100).collect() == df.orderBy("draw").take(100)


def test_top_k_by_count_matches_full_sort(spark):
    counts = spark.range(1, 2000).selectExpr("id", "2000 div id AS count")
    for k in (1, 300, 5000):
        expected = counts.orderBy(F.desc("count"), "id").take(k)
        assert top_k_by_count(counts, "id", k).collect() == expected
