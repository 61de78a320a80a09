"""Row filtering and column cleaning for raw and wide tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattahead.domain import ACTUAL, FORECAST, MARKET_SIGNALS
from wattahead.functions.names import column, quoted, regional_name
from wattahead.functions.numbers import finite, parse_number
from wattahead.functions.times import timestamp_ntz_lit


def filter_period_type(df: DataFrame, *period_types: str) -> DataFrame:
    """Keep the readings whose period type exactly matches one of ``period_types``."""
    return df.filter(F.col("period_type").isin(*period_types))


def separate_periods(
    df: DataFrame, main: str | None = ACTUAL, other: str = FORECAST
) -> DataFrame:
    """Split signals into separate columns per period type, so one aggregation can average both.

    The market signal columns keep the values of ``main`` rows, or of all rows if ``main`` is None.
    Values from ``other`` rows go to suffixed columns such as ``price_forecast``.
    """
    period = F.col("period_type")
    columns = {
        f"{s}_{other.lower()}": F.when(period == other, F.col(s))
        for s in MARKET_SIGNALS
    }
    if main is not None:
        columns |= {
            signal: F.when(period == main, F.col(signal)) for signal in MARKET_SIGNALS
        }
    passthrough_cols = [column(name) for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in columns.items()]
    )


def filter_time_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep the rows with ``ts`` between ``start`` and ``end``, inclusive."""
    if start >= end:
        raise ValueError(
            f"The range must start before it ends, not run from {start} to {end}"
        )
    return df.filter(
        F.col("ts").between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, replacing unparseable strings, NaN and infinities with null."""
    string_cols = {
        field.name
        for field in df.schema.fields
        if isinstance(field.dataType, StringType)
    }

    def to_double(name: str) -> Column:
        return (
            parse_number(column(name))
            if name in string_cols
            else finite(column(name).cast("double"))
        )

    return df.withColumns({name: to_double(name) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any of ``columns``.

    Avoids ``dropna``, which builds a single predicate from which the optimizer infers a number of
    constraints that is exponential in the number of computed columns.
    """
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def add_region_suffix(df: DataFrame, columns: Sequence[str], region: str) -> DataFrame:
    """Rename ``columns`` by appending the region suffix."""
    return df.withColumnsRenamed(
        {name: regional_name(name, region) for name in columns}
    )


def to_long(df: DataFrame, keys: Sequence[str], signals: Sequence[str]) -> DataFrame:
    """Unpivot signal columns into ``(signal_name, reading)`` rows, preserving nulls."""
    return df.unpivot(
        [*keys, "ts"], [column(s) for s in signals], "signal_name", "reading"
    )
