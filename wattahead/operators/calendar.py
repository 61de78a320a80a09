"""Calendar and public holiday features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattahead.functions.names import column
from wattahead.functions.times import (
    DAY_FIRST,
    DAY_FIRST_DATE,
    calendar_fields,
    parse_timestamp,
)

# Australia's states and territories.
AUSTRALIAN_STATES = ("ACT", "NSW", "NT", "QLD", "SA", "TAS", "VIC", "WA")


def add_calendar_features(
    df: DataFrame, source_col: str = "ts", drop_source: bool = False
) -> DataFrame:
    """Add the seven calendar fields from a timestamp, date or string (ISO or day-first) column."""
    timestamp = column(source_col).try_cast("timestamp_ntz")
    if isinstance(df.schema[source_col].dataType, StringType):
        timestamp = F.coalesce(
            parse_timestamp(column(source_col), (DAY_FIRST, DAY_FIRST_DATE)), timestamp
        )
    df = df.withColumn("_moment", timestamp)
    if drop_source:
        df = df.drop(source_col)
    return df.withColumns(calendar_fields(F.col("_moment"))).drop("_moment")


def add_holiday_flags(
    df: DataFrame,
    holidays_df: DataFrame,
    country: str = "AU",
    states: Sequence[str] = AUSTRALIAN_STATES,
) -> DataFrame:
    """Add a ``holiday_<state>`` flag per state, true all day on state and national holidays."""
    unknown_states = [state for state in states if state not in AUSTRALIAN_STATES]
    if country == "AU" and unknown_states:
        raise ValueError(f"Not an Australian state or territory: {unknown_states}")
    flags = {f"holiday_{state.lower()}": _is_holiday(F.lit(state)) for state in states}
    return _with_holidays(df, holidays_df, country, flags)


def add_day_type(
    df: DataFrame, holidays_df: DataFrame, country: str = "AU"
) -> DataFrame:
    """Add ``day_type``: holiday if the row's ``region`` has one, otherwise weekend or weekday."""
    day_type = (
        F.when(_is_holiday(F.col("region")), "holiday")
        .when(F.weekday("ts") >= 5, "weekend")
        .otherwise("weekday")
    )
    return _with_holidays(df, holidays_df, country, {"day_type": day_type})


def _with_holidays(
    df: DataFrame, holidays_df: DataFrame, country: str, columns: dict[str, Column]
) -> DataFrame:
    # Aggregate to one row per date so that duplicate holidays cannot fan out the join.
    holiday_dates_df = (
        holidays_df.filter(F.col("country") == country)
        .groupBy(F.col("holiday_date").alias("_date"))
        .agg(
            F.bool_or(F.col("state_code").isNull()).alias("_national"),
            F.collect_set("state_code").alias("_states"),
        )
    )
    joined_df = df.join(
        holiday_dates_df, F.col("ts").cast("date") == F.col("_date"), "left"
    )
    return joined_df.withColumns(columns).drop(*holiday_dates_df.columns)


def _is_holiday(state: Column) -> Column:
    return F.coalesce(
        F.col("_national") | F.array_contains("_states", state), F.lit(False)
    )
