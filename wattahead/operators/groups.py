"""Apply NumPy functions to grouped DataFrames, for logic that Spark SQL cannot express."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# A group's result: a list of rows, or a mapping from column name to values.
GroupResult = Sequence[Mapping] | Mapping[str, Sequence]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], GroupResult],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, returning the key columns followed by those in ``schema``."""
    output_schema, build_output = _prepare_output(df, keys, schema)

    def process_group(key, group):
        return build_output(key, func(group))

    return (
        repartition_by_keys(df, keys)
        .groupBy(*keys)
        .applyInArrow(process_group, output_schema)
    )


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], GroupResult],
    schema: str,
    tasks_per_core: int = 2,
) -> DataFrame:
    """Like ``apply_per_group``, but also pass the matching rows of ``right_df``, if any."""
    output_schema, build_output = _prepare_output(left_df, keys, schema)

    def process_cogroup(key, left, right):
        return build_output(key, func(left, right) if left.num_rows else [])

    # Assign new column IDs to avoid self-join ambiguity, since both sides often share lineage.
    right_groups = repartition_by_keys(
        right_df.toDF(*right_df.columns), keys, tasks_per_core
    ).groupBy(*keys)
    left_groups = repartition_by_keys(left_df, keys, tasks_per_core).groupBy(*keys)
    return left_groups.cogroup(right_groups).applyInArrow(
        process_cogroup, output_schema
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 2
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to use all cores.

    Adaptive query execution sizes partitions by bytes, so without an explicit count it would
    coalesce small but compute-heavy groups into one task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    return df.repartition(max(shuffle_partitions, min_partitions), *keys)


def to_numpy_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Stack a non-empty column of equal-length arrays as matrix rows. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def to_numpy_vector(list_scalar: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list scalar to a NumPy array."""
    return list_scalar.values.to_numpy(zero_copy_only=False)


def keyed_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    """Build a schema from the key fields of ``df``, followed by the fields in ``schema``."""
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    return StructType([*key_fields, *StructType.fromDDL(schema).fields])


def _prepare_output(
    df: DataFrame, keys: Sequence[str], schema: str
) -> tuple[StructType, Callable]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_output(key: tuple[pa.Scalar, ...], result: GroupResult) -> pa.Table:
        to_table = (
            pa.Table.from_pydict
            if isinstance(result, Mapping)
            else pa.Table.from_pylist
        )
        table = to_table(result, schema=arrow_schema)
        for position, (name, value) in enumerate(zip(keys, key)):
            table = table.add_column(position, name, pa.repeat(value, table.num_rows))
        return table

    return keyed_schema(df, keys, schema), build_output
