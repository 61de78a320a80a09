"""Fill gaps with a cubic spline over a whole series, as an alternative to local cubic interpolation.

Observed values are never changed. Nothing is filled before a series' first observation, or in a
series with fewer than four observations.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattahead.functions.arrays import has_nulls, to_double_array
from wattahead.functions.names import quoted
from wattahead.functions.times import epoch_hours
from wattahead.operators.groups import (
    GroupResult,
    apply_per_group,
    to_numpy_matrix,
    repartition_by_keys,
)
from wattahead.operators.windows import series_window

_MIN_KNOTS = 4
# A knot's influence on an interpolating spline at least halves with each knot in between, so the
# effect of knots further away than this is below double precision.
_OVERLAP_KNOTS = 64
# Tension weights goodness of fit against smoothness. At this value a spline is effectively linear.
_MIN_TENSION = 1e-9
_MAX_TENSION_STEPS = 50


def fill_by_spline(
    grid_df: DataFrame, keys: Sequence[str], block_knots: int = 8192
) -> DataFrame:
    """Fill gaps in ``reading`` by not-a-knot spline interpolation, and flag them in ``is_filled``.

    The last segment is extrapolated past the last observation. Long series are solved in
    overlapping blocks, which gives the same values as solving the whole series at once.
    """
    running_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    knot = F.col("knot")
    overlap = F.when(F.col("reading").isNotNull(), _OVERLAP_KNOTS).otherwise(0)
    block_ids = F.sequence(
        F.floor(F.greatest(knot - overlap, F.lit(0)) / block_knots),
        F.floor((knot + overlap) / block_knots),
    )
    blocks_df = (
        grid_df.withColumn("knot", F.count("reading").over(running_window))
        .withColumn("block", F.explode(block_ids))
        .withColumn("owned", F.col("block") == F.floor(knot / block_knots))
        .select(
            *keys,
            "block",
            "owned",
            "ts",
            epoch_hours(F.col("ts")).alias("t"),
            "reading",
        )
    )
    schema = "ts timestamp_ntz, reading double, is_filled boolean"
    return apply_per_group(
        blocks_df, [*keys, "block"], _interpolate_block, schema
    ).drop("block")


def fill_by_smoothing(
    table: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 1.0,
    bundle_columns: int = 20,
) -> DataFrame:
    """Fill nulls in the columns of an hourly table using smoothing splines (Reinsch, 1967).

    Each column is fitted with the minimum-curvature spline whose mean squared error is
    ``tolerance``, extrapolated linearly past the last observation. This constraint needs a column's
    full history (70 kB per year) in one task, but columns are independent. They are packed into
    arrays of up to ``bundle_columns``; Spark selects the bundles that contain nulls, and each task
    solves one bundle at a time.
    """
    starts = range(0, len(columns), bundle_columns)
    bundle_keys = [*keys, "bundle"]
    arrays = F.array(
        *[to_double_array(columns[start : start + bundle_columns]) for start in starts]
    )
    bundles_df = table.select(*keys, "ts", F.posexplode(arrays).alias("bundle", "y"))
    incomplete_keys_df = (
        bundles_df.where(has_nulls(F.col("y"))).select(*bundle_keys).distinct()
    )
    incomplete_df = repartition_by_keys(bundles_df, bundle_keys).join(
        incomplete_keys_df, bundle_keys, "left_semi"
    )
    fills_df = apply_per_group(
        incomplete_df.withColumn("t", epoch_hours(F.col("ts"))),
        bundle_keys,
        partial(_smooth_series, tolerance=tolerance),
        "ts timestamp_ntz, position int, y double",
    ).withColumn("position", F.col("bundle") * bundle_columns + F.col("position"))
    fill_map = F.map_from_entries(F.collect_list(F.struct("position", "y")))
    fill_maps_df = fills_df.groupBy(*keys, "ts").agg(fill_map.alias("_patch"))
    joined_df = table.join(fill_maps_df, [*keys, "ts"], "left")
    fill_exprs = {
        c: F.expr(f"coalesce({quoted(c)}, _patch[{i}])") for i, c in enumerate(columns)
    }
    return joined_df.withColumns(fill_exprs).selectExpr(*map(quoted, table.columns))


def _interpolate_block(group: pa.Table) -> GroupResult:
    group = group.sort_by("ts")
    t = group["t"].to_numpy()
    y = group["reading"].to_numpy().copy()
    known, gaps = _known_and_fillable(y)
    if gaps.any():
        y[gaps] = _evaluate_spline(
            t[gaps], t[known], y[known], _not_a_knot_curvature(t[known], y[known])
        )
    output_mask = group["owned"].to_numpy()
    return {
        "ts": group["ts"].filter(output_mask),
        "reading": pa.array(y[output_mask], from_pandas=True),
        "is_filled": gaps[output_mask],
    }


def _smooth_series(group: pa.Table, tolerance: float) -> GroupResult:
    group = group.sort_by("ts")
    t = group["t"].to_numpy()
    values = to_numpy_matrix(group["y"])
    known, gaps = _known_and_fillable(values)
    gap_cols = np.flatnonzero(gaps.any(axis=0))
    if not len(gap_cols):
        return []
    series = [(t[known[:, c]], values[known[:, c], c]) for c in gap_cols]
    fill_values = np.full(values.shape, np.nan)
    for c, (knots, _), (fitted, curvature) in zip(
        gap_cols, series, _fit_smoothing_splines(series, tolerance)
    ):
        # Add a knot on the final tangent, one step past the end, so that extrapolation is linear.
        step = knots[-1] - knots[-2]
        extrapolated = 2 * fitted[-1] - fitted[-2] + curvature[-2] * step**2 / 6
        extended = (
            np.r_[knots, knots[-1] + step],
            np.r_[fitted, extrapolated],
            np.r_[curvature, 0.0],
        )
        fill_values[gaps[:, c], c] = _evaluate_spline(t[gaps[:, c]], *extended)
    row_idx, col_idx = np.nonzero(gaps)
    return {
        "ts": group["ts"].take(row_idx),
        "position": col_idx,
        "y": fill_values[gaps],
    }


def _known_and_fillable(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known = ~np.isnan(values)
    cumulative_count = known.cumsum(axis=0)
    return known, ~known & (cumulative_count > 0) & (cumulative_count[-1] >= _MIN_KNOTS)


def _evaluate_spline(
    t: np.ndarray, knots: np.ndarray, y: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Evaluate a cubic spline at ``t``, given its values and second derivatives at the knots."""
    i = np.minimum(np.searchsorted(knots, t), len(knots) - 1) - 1
    width, u = knots[i + 1] - knots[i], t - knots[i]
    slope = (y[i + 1] - y[i]) / width - width * (
        2 * curvature[i] + curvature[i + 1]
    ) / 6
    cubic_coeff = (curvature[i + 1] - curvature[i]) / (6 * width)
    return y[i] + u * (slope + u * (curvature[i] / 2 + u * cubic_coeff))


def _not_a_knot_curvature(knots: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve for the second derivatives at the knots under not-a-knot boundary conditions."""
    h = np.diff(knots)
    first_ratio = h[0] / h[1]
    last_ratio = h[-1] / h[-2]
    subdiag = h[:-1].tolist()
    diag = (2 * (h[:-1] + h[1:])).tolist()
    superdiag = h[1:].tolist()
    diag[0] += float(h[0] * (1 + first_ratio))
    superdiag[0] -= float(h[0] * first_ratio)
    diag[-1] += float(h[-1] * (1 + last_ratio))
    subdiag[-1] -= float(h[-1] * last_ratio)
    m = (6 * np.diff(np.diff(y) / h)).tolist()
    for i in range(1, len(m)):
        factor = subdiag[i] / diag[i - 1]
        diag[i] -= factor * superdiag[i - 1]
        m[i] -= factor * m[i - 1]
    m[-1] /= diag[-1]
    for i in range(len(m) - 2, -1, -1):
        m[i] = (m[i] - superdiag[i] * m[i + 1]) / diag[i]
    return np.array(
        [m[0] + first_ratio * (m[0] - m[1]), *m, m[-1] + last_ratio * (m[-1] - m[-2])]
    )


def _fit_smoothing_splines(
    series: Sequence[tuple], tolerance: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return fitted values and second derivatives for each ``(knots, y)``, solved as one batch.

    With Q the second-difference matrix and T the spline's tridiagonal matrix, the residuals are Qu
    where (Q'Q + pT)u = Q'y. Newton's method finds the tension p at which the mean squared error
    equals ``tolerance``.
    """
    counts = np.array([len(knots) for knots, _ in series])
    h = np.ones((counts.max() - 1, len(series)))
    y = np.zeros((counts.max(), len(series)))
    for c, (knots, values) in enumerate(series):
        h[: len(knots) - 1, c], y[: len(knots), c] = np.diff(knots), values
    # Shorter series are padded with equations whose solution is zero.
    valid_mask = np.arange(counts.max() - 2)[:, None] < counts - 2
    q_left = valid_mask / h[:-1]
    q_right = valid_mask / h[1:]
    q_mid = -q_left - q_right
    t_main = (h[:-1] + h[1:]) / 3
    t_off = valid_mask[1:] * h[1:-1] / 6

    def pad(band: np.ndarray, before: int, after: int) -> np.ndarray:
        return np.pad(band, ((before, after), (0, 0)))

    second_diffs = q_left * y[:-2] + q_mid * y[1:-1] + q_right * y[2:]
    tension = np.ones(len(series))
    target_sse = tolerance * counts
    for _ in range(_MAX_TENSION_STEPS):
        solve = _banded_solver(
            q_left**2 + q_mid**2 + q_right**2 + tension * t_main,
            pad(
                q_mid[:-1] * q_left[1:] + q_right[:-1] * q_mid[1:] + tension * t_off,
                0,
                1,
            ),
            pad(q_right[:-2] * q_left[2:], 0, 2),
        )
        u = solve(second_diffs)
        residual = pad(q_left * u, 0, 2) + pad(q_mid * u, 1, 1) + pad(q_right * u, 2, 0)
        curvature, sse = pad(tension * u, 1, 1), (residual**2).sum(axis=0)
        excess = np.sqrt(sse / target_sse) - 1
        if np.all((np.abs(excess) < 1e-6) | ((excess < 0) & (tension <= _MIN_TENSION))):
            break
        tu = t_main * u + pad(t_off * u[1:], 0, 1) + pad(t_off * u[:-1], 1, 0)
        slope = np.maximum(
            (tu * (u - tension * solve(tu))).sum(axis=0), np.finfo(float).tiny
        )
        next_tension = np.where(sse > 0, tension + sse * excess / slope, 0)
        tension = np.maximum(np.maximum(next_tension, tension / 1000), _MIN_TENSION)
    else:
        raise ArithmeticError(
            f"A smoothing spline did not converge in {_MAX_TENSION_STEPS} steps"
        )
    return [
        (y[:n, c] - residual[:n, c], curvature[:n, c]) for c, n in enumerate(counts)
    ]


def _banded_solver(diag: np.ndarray, off_diag1: np.ndarray, off_diag2: np.ndarray):
    """Factor symmetric pentadiagonal systems, one per column, and return a function to solve them."""
    n = len(diag)

    def deinterleave(band: np.ndarray, pad_value: float = 0.0) -> np.ndarray:
        padded = np.concatenate([band, np.full((n % 2, band.shape[1]), pad_value)])
        return np.array([padded[::2], padded[1::2]])

    (diag_even, diag_odd), (off1_even, off1_odd), off2 = (
        deinterleave(diag, 1.0),
        deinterleave(off_diag1),
        deinterleave(off_diag2),
    )
    solve = _cyclic_reduction_solver(
        np.array([[diag_even, off1_even], [off1_even, diag_odd]]),
        np.array([[off2[0], np.zeros_like(off1_odd)], [off1_odd, off2[1]]]),
    )
    return (
        lambda rhs: solve(deinterleave(rhs)[:, None])[:, 0]
        .swapaxes(0, 1)
        .reshape(n + n % 2, -1)[:n]
    )


def _cyclic_reduction_solver(diag: np.ndarray, superdiag: np.ndarray):
    """Build a cyclic reduction solver for 2 x 2 blocks with axes ``(row, column, pair, system)``.

    ``superdiag`` couples each pair of unknowns to the next. All even pairs are eliminated at once
    by Cholesky decomposition, which leaves a system of the same form and half the size.
    """
    n_odd = diag.shape[2] // 2
    n_links = (diag.shape[2] - 1) // 2
    l00 = np.sqrt(diag[0, 0, ::2])
    l10 = diag[0, 1, ::2] / l00
    l11 = np.sqrt(diag[1, 1, ::2] - l10**2)

    def forward_substitute(blocks: np.ndarray) -> np.ndarray:
        top = blocks[0] / l00
        return np.array([top, (blocks[1] - l10 * top) / l11])

    transpose_matmul = partial(np.einsum, "kips,kjps->ijps")
    matmul = partial(np.einsum, "ikps,kjps->ijps")
    subdiag = np.zeros_like(diag[:, :, ::2])
    subdiag[:, :, 1:] = superdiag[:, :, 1 : 2 * n_links : 2].swapaxes(0, 1)
    next_coupling, prev_coupling = (
        forward_substitute(superdiag[:, :, ::2]),
        forward_substitute(subdiag)[:, :, 1:],
    )
    odd_diag = diag[:, :, 1::2].copy()
    odd_superdiag = np.zeros_like(diag[:, :, 1::2])
    odd_superdiag[:, :, :n_links] -= transpose_matmul(
        prev_coupling, next_coupling[:, :, 1:]
    )
    next_coupling = next_coupling[:, :, :n_odd]
    odd_diag -= transpose_matmul(next_coupling, next_coupling)
    odd_diag[:, :, :n_links] -= transpose_matmul(prev_coupling, prev_coupling)
    solve_odd = _cyclic_reduction_solver(odd_diag, odd_superdiag) if n_odd else np.copy

    def solve(rhs: np.ndarray) -> np.ndarray:
        x = np.empty_like(rhs)
        even = forward_substitute(rhs[:, :, ::2])
        odd = rhs[:, :, 1::2] - transpose_matmul(next_coupling, even[:, :, :n_odd])
        odd[:, :, :n_links] -= transpose_matmul(prev_coupling, even[:, :, 1:])
        x[:, :, 1::2] = odd = solve_odd(odd)
        even[:, :, :n_odd] -= matmul(next_coupling, odd)
        even[:, :, 1:] -= matmul(prev_coupling, odd[:, :, :n_links])
        x[1, :, ::2] = bottom = even[1] / l11
        x[0, :, ::2] = (even[0] - l10 * bottom) / l00
        return x

    return solve
