"""Chronological splits, and feature-label pairs that never cross a split boundary."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.domain import HORIZONS
from wattahead.functions.names import column
from wattahead.operators.windows import series_window


class Fold(NamedTuple):
    """The row numbers used to train and test one model."""

    train: range
    test: range


# A function that returns the folds of a series given its row count.
Folds = Callable[[int], Sequence[Fold]]


@dataclass(frozen=True)
class Split:
    """A train/validation/test split by row position, with a one-row gap after each set.

    The last row is the forecast origin and is excluded from all three sets.
    """

    train_percent: int = 90
    validation_percent: int = 5

    def __post_init__(self) -> None:
        if (
            not 0
            < self.train_percent
            <= self.train_percent + self.validation_percent
            < 100
        ):
            raise ValueError(f"{self} leaves no training or no test rows")

    def bounds(
        self, n_rows: int | Column, validation: bool = True
    ) -> Mapping[str, tuple]:
        """Return each split's ``[start, stop)``. Without ``validation``, its rows go to training."""
        floor = F.floor if isinstance(n_rows, Column) else math.floor
        n_usable = n_rows - 2
        train_stop = floor(n_usable * self.train_percent / 100)
        validation_stop = floor(
            n_usable * (self.train_percent + self.validation_percent) / 100
        )
        test_bounds = (validation_stop + 1, n_usable)
        if not validation:
            return {"train": (0, validation_stop), "test": test_bounds}
        return {
            "train": (0, train_stop),
            "validation": (train_stop + 1, validation_stop),
            "test": test_bounds,
        }

    def label(self, validation: bool = True) -> Column:
        """Label each row numbered by ``number_rows`` with its split name, ``origin`` or ``gap``."""
        row_no, n_rows = F.col("row_no"), F.col("n_rows")
        label = F.when(row_no == n_rows - 1, "origin")
        for split_name, (start, stop) in self.bounds(n_rows, validation).items():
            label = label.when((row_no >= start) & (row_no < stop), split_name)
        return label.otherwise("gap")

    def holdout(self, n_rows: int) -> list[Fold]:
        """Return a single train/test fold, for models that need no validation set."""
        bounds = self.bounds(n_rows, validation=False)
        return [Fold(range(*bounds["train"]), range(*bounds["test"]))]

    def tuning(self, n_rows: int) -> list[Fold]:
        """Return a single fold that evaluates on the validation set, leaving the test set unseen."""
        bounds = self.bounds(n_rows)
        return [Fold(range(*bounds["train"]), range(*bounds["validation"]))]


@dataclass(frozen=True)
class RollingOrigin:
    """Expanding-window cross-validation that tests on equal slices of a series' second half.

    Each fold trains on all rows up to ``gap_rows`` before its test slice. The gap prevents leakage
    between neighbouring hours, which are highly correlated.
    """

    n_folds: int = 5
    gap_rows: int = 24

    def folds(self, n_rows: int) -> list[Fold]:
        """Return the folds of a series in chronological order."""
        edges = [
            (self.n_folds + k) * n_rows // (2 * self.n_folds)
            for k in range(self.n_folds + 1)
        ]
        return [
            Fold(range(start - self.gap_rows), range(start, stop))
            for start, stop in zip(edges, edges[1:])
        ]


def build_horizon_pairs(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    horizons: Sequence[int] = HORIZONS,
    step: timedelta | None = None,
) -> DataFrame:
    """Pair each row with later rows in the same ``split_name``, adding ``horizon, label_ts, label``.

    By default a horizon is a row offset, so it spans more time where hours are missing. If the
    grid's ``step`` is given, it counts time steps instead, and pairs with no label row are omitted.
    """
    min_offset = min(horizons) if step is None else 1
    lookahead_window = series_window([*keys, "split_name"]).rowsBetween(
        min_offset, max(horizons)
    )
    label_struct = F.struct(
        F.col("ts").alias("label_ts"), column(label_col).alias("label")
    )
    if step is None:
        horizon = F.col("_offset") + min_offset
    else:
        horizon = (F.col("_later.label_ts") - F.col("ts")).cast(
            "long"
        ) / step.total_seconds()
    return (
        df.filter(~F.col("split_name").isin("gap", "origin"))
        .withColumn("_ahead", F.collect_list(label_struct).over(lookahead_window))
        .select("*", F.posexplode("_ahead").alias("_offset", "_later"))
        .filter(horizon.isin(list(horizons)))
        .select(
            *map(column, df.columns), horizon.cast("int").alias("horizon"), "_later.*"
        )
    )
