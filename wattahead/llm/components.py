"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.operators.joins import skew_join_summary
from wattahead.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two columns of the same sortable type. Root nodes get no output row.
    Neighbours of high-degree nodes are never collected: the minimum is partially aggregated before
    the shuffle, and adaptive query execution splits the skewed join back to the edges.
    """
    current_edges_df = materialize(_canonicalize_edges(edges_df))
    while not _is_star_forest(current_edges_df):
        current_edges_df = materialize(_small_star(_large_star(current_edges_df)))
    return current_edges_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.toDF("one", "other").filter(
        F.col("one") != F.col("other")
    )
    return non_loop_edges_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _min_neighbour(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = _min_neighbour(edges_df).withColumnRenamed("node", "root")
    joined_df = skew_join_summary(edges_df, min_neighbour_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join_summary(edges_df, _min_neighbour(edges_df), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _canonicalize_edges(joined_df.select(source_node, "lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).isEmpty()
