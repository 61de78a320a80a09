"""Pivot and unpivot regional data between long and wide formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattahead.domain import ANCHOR_REGION, REGIONS
from wattahead.functions.names import column, quoted, regional_name
from wattahead.operators.resample import densify
from wattahead.operators.windows import series_window


def join_regions(
    hourly_df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    regions: Sequence[str] = REGIONS,
    anchor: str = ANCHOR_REGION,
    anchor_filter: Column | None = None,
) -> DataFrame:
    """Pivot each region's signals into columns on the anchor region's dense hourly grid.

    Equivalent to left joining every region to the anchor, but done in one aggregation. Hours
    outside the anchor's time range are dropped. ``anchor_filter`` restricts which anchor rows
    define that range.
    """
    if anchor not in regions:
        raise ValueError(
            f"The anchor {anchor!r} must be one of the regions {list(regions)}"
        )
    is_anchor = (F.col("region") == anchor) & (
        F.lit(True) if anchor_filter is None else anchor_filter
    )
    pivot_exprs = [
        F.expr(
            f"max(if(_slot = {slot}, {quoted(s)}, NULL)) AS {quoted(regional_name(s, region))}"
        )
        for s in signals
        for slot, region in enumerate(regions, start=1)
    ]
    # Repartition by series so that the aggregation and all later windows share one shuffle.
    wide_df = (
        hourly_df.filter(F.col("region").isin(*regions))
        .withColumn("_slot", F.array_position(F.lit(list(regions)), F.col("region")))
        .repartition(*keys)
        .groupBy(*keys, "ts")
        .agg(*pivot_exprs, F.max(F.when(is_anchor, F.col("ts"))).alias("_anchor"))
    )
    full_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_range = F.col("ts").between(
        F.min("_anchor").over(full_window), F.max("_anchor").over(full_window)
    )
    return densify(
        wide_df.withColumn("_keep", in_range).filter("_keep").drop("_keep", "_anchor"),
        keys,
    )


def split_regions(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    regions: Sequence[str] = REGIONS,
) -> DataFrame:
    """Unpivot each wide row into one row per region, with ``id_cols`` and the region's measures."""
    region_structs = [
        F.struct(
            F.lit(region).alias("region"),
            *[
                column(regional_name(measure, region)).alias(measure)
                for measure in measures
            ],
        )
        for region in regions
    ]
    return wide_df.select(*id_cols, F.inline(F.array(*region_structs)))
