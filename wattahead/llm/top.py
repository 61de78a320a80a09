"""Top-k selection and sampling for large tables, without collecting k rows per partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.session import materialize


def passes_hash_prefilter(hash_col: Column, k: int, n_rows: Column | int) -> Column:
    """Check whether a 64-bit hash could plausibly be among the ``k`` smallest of ``n_rows``."""
    return (hash_col / 2.0**64 + 0.5) * n_rows <= 2 * k + 50


def sample_by_hash(df: DataFrame, key: str, k: int) -> DataFrame:
    """Deterministically sample the ``k`` rows with the smallest ``key``, a unique hash column."""
    df = materialize(df)
    return (
        df.filter(passes_hash_prefilter(F.col(key), k, df.count()))
        .orderBy(key)
        .limit(k)
    )


def top_k_by_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``count``, breaking ties by ``key``. Scans the input twice."""
    bucket = F.floor(8 * F.log2("count"))
    min_bucket = 0
    running_total = 0
    for min_bucket, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + bucket_size) >= k:
            break
    return counts.filter(bucket >= min_bucket).orderBy(F.desc("count"), key).limit(k)
