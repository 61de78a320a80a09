"""Helpers for adding result columns to a DataFrame without accidental column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "computed")
    df = df.withColumn(temp_name, struct)
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def unpack_row(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns and append ``results``."""
    temp_name = unique_column_name(packed_df.select("row.*"), "results")
    struct = F.struct(*(column.alias(field) for field, column in results.items()))
    # Compute the results first, because an unpacked column may itself be named "row".
    unpacked_df = packed_df.select(struct.alias(temp_name), "row").select(
        "row.*", temp_name
    )
    return with_struct_fields(unpacked_df, F.col(temp_name)).drop(temp_name)
