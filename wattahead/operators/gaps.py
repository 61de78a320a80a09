"""Detect gaps in time series and fill them by local cubic interpolation."""

from collections.abc import Sequence
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattahead.functions.arrays import to_double_array
from wattahead.functions.names import column, quoted
from wattahead.functions.times import epoch_hours
from wattahead.operators.windows import series_window
from wattahead.session import limit_codegen_method_size

# Interpolation uses at most two observations on either side of a gap.
_NEIGHBOURS_PER_SIDE = 2


def fill_gaps(
    grid: DataFrame, keys: Sequence[str], value: str = "reading"
) -> DataFrame:
    """Fill nulls in the ``value`` column and record the method used in ``fill_kind``.

    Gaps use ``cubic`` interpolation through the two nearest observations on each side, or
    ``linear`` if a side has only one. Nulls after the last observation are forward-filled
    (``held``) because cubic extrapolation would diverge. Those before the first (``leading``)
    stay null.

    Cubic interpolation can overshoot near a spike, and it looks ahead by two observations.
    """
    reading = column(value)
    points_df = grid.withColumn("_t", epoch_hours(F.col("ts"))).withColumn(
        "_point",
        F.when(
            reading.isNotNull(), F.struct(F.col("_t").alias("t"), reading.alias("y"))
        ),
    )
    neighbour_cols = {
        f"_{func_name}{offset}": F.expr(
            f"{func_name}(_point, {offset}) IGNORE NULLS"
        ).over(series_window(keys))
        for func_name, offset in (("lag", 2), ("lag", 1), ("lead", 1), ("lead", 2))
    }
    lag2, lag1, lead1, lead2 = (F.col(name) for name in neighbour_cols)
    fill_kind_expr = (
        F.when(reading.isNotNull(), "observed")
        .when(lag1.isNull(), "leading")
        .when(lead1.isNull(), "held")
        .when(lag2.isNull() | lead2.isNull(), "linear")
        .otherwise("cubic")
    )
    fill_kind, t = F.col("fill_kind"), F.col("_t")
    filled_value = (
        F.when(fill_kind == "observed", reading)
        .when(fill_kind == "held", lag1["y"])
        .when(fill_kind == "linear", _polynomial_at(t, [lag1, lead1]))
        .when(fill_kind == "cubic", _polynomial_at(t, [lag1, lead1, lag2, lead2]))
    )
    return (
        points_df.withColumns(neighbour_cols)
        .withColumn("fill_kind", fill_kind_expr)
        .withColumn(value, filled_value)
        .drop("_t", "_point", *neighbour_cols)
    )


def fill_columns(
    table: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``fill_gaps`` to multiple columns of a wide table, each as an independent series.

    Only cells within two rows of a null can contribute to a fill, so only those are unpivoted and
    the cost scales with the number of gaps. The full row is carried as a struct on its first cell
    and merged with the filled values afterwards. This needs no join, and no shuffle if the table
    is already partitioned by series.
    """
    limit_codegen_method_size(table.sparkSession)
    cells = F.col("_cells")
    position = F.col("_position")
    reading = F.col("reading")
    # Non-null cells map to position 0, which is always unpivoted anyway.
    null_positions_sql = ", ".join(
        f"if({quoted(name)} IS NULL, {i}, 0)" for i, name in enumerate(columns)
    )
    neighbour_nulls = [
        F.lag("_nulls", offset).over(series_window(keys))
        for offset in range(-_NEIGHBOURS_PER_SIDE, _NEIGHBOURS_PER_SIDE + 1)
    ]
    first_cell = F.array(F.lit(0))
    near_gap_positions = F.array_distinct(
        F.concat(first_cell, *[F.nvl(nulls, first_cell) for nulls in neighbour_nulls])
    )
    passthrough_cols = [
        name for name in table.columns if name not in (*keys, "ts", *columns)
    ]
    row_struct = F.when(
        position == 0, F.struct(cells, *map(column, passthrough_cols))
    ).alias("_row")
    array_cols = to_double_array(columns).alias("_cells"), F.expr(
        f"array_distinct(array({null_positions_sql})) AS _nulls"
    )
    unpivoted_df = (
        table.select(*keys, "ts", *map(column, passthrough_cols), *array_cols)
        .withColumn("_near_gap", near_gap_positions)
        .withColumn("_position", F.explode("_near_gap"))
        .select(
            *keys, position, "ts", F.get(cells, position).alias("reading"), row_struct
        )
    )
    is_filled = (F.col("fill_kind") != "observed") & reading.isNotNull()
    # A window sorts the wide rows once and leaves them in time order. A groupBy with collect_list
    # would sort them twice.
    row_window = Window.partitionBy(*keys, "ts").orderBy(position)
    full_row_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "_gaps": F.collect_list(F.when(is_filled, position)).over(full_row_window),
        "_fills": F.collect_list(F.when(is_filled, reading)).over(full_row_window),
        "_cell_no": F.row_number().over(row_window),
    }
    output_exprs = {name: f"_row.{quoted(name)}" for name in passthrough_cols}
    output_exprs |= {
        name: f"coalesce(get(_row._cells, {i}), get(_fills, int(array_position(_gaps, {i})) - 1))"
        for i, name in enumerate(columns)
    }
    return (
        fill_gaps(unpivoted_df, [*keys, "_position"])
        .filter((position == 0) | ~F.col("fill_kind").isin("observed", "leading"))
        .withColumns(window_cols)
        .filter(F.col("_cell_no") == 1)
        .selectExpr(
            *[f"{output_exprs.get(c, quoted(c))} AS {quoted(c)}" for c in table.columns]
        )
    )


def consecutive_run_id(keys: Sequence[str]) -> Column:
    """Return an ID for each run of consecutive hours within a series (gaps and islands)."""
    return epoch_hours(F.col("ts")).cast("long") - F.row_number().over(
        series_window(keys)
    )


def find_gap_runs(
    grid: DataFrame, keys: Sequence[str], value: str = "reading"
) -> DataFrame:
    """Return each maximal run of nulls on an hourly grid, with its position in the series."""
    boundary_flags = {
        "_opens": F.lag("ts").over(series_window(keys)).isNull(),
        "_closes": F.lead("ts").over(series_window(keys)).isNull(),
    }
    is_leading, is_trailing = (F.bool_or(name) for name in boundary_flags)
    position_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("interior")
    )
    return (
        grid.withColumns(boundary_flags)
        .filter(column(value).isNull())
        .withColumn("_run", consecutive_run_id(keys))
        .groupBy(*keys, "_run")
        .agg(
            F.min("ts").alias("gap_start"),
            F.max("ts").alias("gap_end"),
            F.count("*").alias("n_hours"),
            position_kind.alias("position_kind"),
        )
        .drop("_run")
    )


def _polynomial_at(t: Column, points: Sequence[Column]) -> Column:
    """Evaluate the Lagrange polynomial through ``points`` at ``t``.

    Values are taken relative to the first point so that a constant series stays exactly constant.
    """
    times = [point["t"] for point in points]
    values = [point["y"] for point in points]
    terms = [values[0]]
    for j in range(1, len(points)):
        factors = [
            (t - t_k) / (times[j] - t_k) for k, t_k in enumerate(times) if k != j
        ]
        terms.append(reduce(mul, factors, values[j] - values[0]))
    return reduce(add, terms)
