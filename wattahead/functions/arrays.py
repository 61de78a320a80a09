"""Column expressions for feature vectors and arrays of names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattahead.functions.names import quoted


def to_double_array(names: Sequence[str]) -> Column:
    """Combine columns, in the given order, into an array of doubles. Booleans become 0 and 1."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"
    )


def to_named_array(alias: str, names: Sequence[str]) -> Column:
    """Build an aliased ``to_double_array`` column with ``names`` persisted in its metadata."""
    return to_double_array(names).alias(alias, metadata={"names": list(names)})


def length(array_col: Column) -> Column:
    """Return the array's length, or 0 if the array is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def has_nulls(array_col: Column) -> Column:
    """Return true if any element is null."""
    return F.exists(array_col, lambda x: x.isNull())


def has_duplicates(array_col: Column) -> Column:
    """Return true if any element occurs more than once."""
    return F.array_size(F.array_distinct(array_col)) < F.array_size(array_col)


def indices_in(names: Column, known_names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in ``known_names``, or null if it is not found."""
    lookup = F.lit(list(known_names))
    return F.transform(
        names,
        lambda name: (F.nullifzero(F.array_position(lookup, name)) - 1).cast("int"),
    )


def weighted_sum(values: Column, indices: Column, weights: Column) -> Column:
    """Sum ``weights[i] * values[indices[i]]``."""
    terms = F.zip_with(indices, weights, lambda index, weight: weight * values[index])
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
