"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast row limit. For a narrow table, this gives a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup_df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow table if ``n_rows`` is within the limit and broadcast joins are enabled.

    Spark estimates the size of a filtered or aggregated table from its source. Accurate statistics
    are only available at runtime, by which point the large side has already been shuffled.
    """
    threshold = lookup_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return (
        lookup_df
        if n_rows > BROADCAST_ROWS or threshold.startswith("-")
        else F.broadcast(lookup_df)
    )


def skew_join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, splitting skewed keys across tasks.

    Adaptive query execution only handles skew if it shuffles both sides for the join. An aggregate
    is already partitioned by its keys, so without a rebalance each key would go to a single task.

    For high-cardinality keys, set ``partitions`` to use a shuffle hash join with a fixed task
    count instead. Each task holds only its partition of the summary and streams ``rows``, so a
    skewed key is not split but needs no extra memory.
    """
    if partitions:
        build_df = summary_df.repartition(partitions, *keys).hint("shuffle_hash")
        return rows.repartition(partitions, *keys).join(build_df, list(keys), how)
    return rows.join(summary_df.hint("rebalance"), list(keys), how)
