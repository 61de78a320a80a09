"""Naming conventions for columns and published series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published forecast series names use a suffix for these two models and a prefix for all others.
SERIES_SUFFIXES = {"linear": "_linModel-inferred", "forest": "_RFRModel-inferred"}
SERIES_PREFIX = "prices_"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks.

    Operators on wide tables build their per-column expressions as SQL strings, which takes one JVM
    call per column instead of about a hundred with the ``Column`` API.
    """
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name."""
    return F.expr(quoted(name))


def regional_name(name: str, region: str) -> str:
    """Add a region suffix to a column name: ``price`` in ``SA`` becomes ``price_sa``."""
    return f"{name}_{region.lower()}"


def diff_name(name: str) -> str:
    """Return the column name for the first difference of ``name``."""
    return f"d_{name}"


def series_name(model_name: Column, region: Column) -> Column:
    """Build the forecast series name for a model and region."""
    suffixed_names = [
        F.when(model_name == model, F.concat(region, F.lit(suffix)))
        for model, suffix in SERIES_SUFFIXES.items()
    ]
    return F.coalesce(*suffixed_names, F.concat(F.lit(SERIES_PREFIX), region))


def region_of(name: Column) -> Column:
    """Extract the region from a name such as ``price_SA``: the text after the first underscore."""
    return F.get(F.split(name, "_", 2), 1)
