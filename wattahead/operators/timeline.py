"""The feature table as model input: numbered rows with feature and price arrays."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.domain import FEATURES, HORIZONS, REGIONS
from wattahead.functions.arrays import to_named_array, indices_in
from wattahead.functions.names import regional_name
from wattahead.functions.times import add_time_steps
from wattahead.operators.features import MARKET_KEY
from wattahead.operators.groups import to_numpy_matrix
from wattahead.operators.splits import Split, build_horizon_pairs
from wattahead.operators.windows import number_rows
from wattahead.session import materialize


@dataclass(frozen=True)
class Timeline:
    """Rows of ``keys, ts, row_no, n_rows, features, prices``, with both arrays' element names."""

    rows: DataFrame
    keys: Sequence[str] = MARKET_KEY
    feature_names: Sequence[str] = FEATURES
    regions: Sequence[str] = REGIONS
    horizons: Sequence[int] = HORIZONS
    split: Split = Split()
    # Rows per block. Limits how much of a series a block-wise operator holds in memory.
    block_rows: int = 8192

    @classmethod
    def of(cls, wide_df: DataFrame, **settings) -> "Timeline":
        """Build a timeline from a complete wide table with a ``price_<region>`` column per region."""
        timeline = cls(wide_df, **settings)
        target_cols = [regional_name("price", region) for region in timeline.regions]
        packed_df = wide_df.select(
            *timeline.keys,
            "ts",
            to_named_array("features", timeline.feature_names),
            to_named_array("prices", target_cols),
        )
        return replace(timeline, rows=number_rows(packed_df, timeline.keys))

    def materialized(self) -> "Timeline":
        """Return a materialized copy, to avoid recomputation in jobs that read it several times."""
        return replace(self, rows=materialize(self.rows))

    def validated(self) -> "Timeline":
        """Return a copy that raises an error on evaluation if a feature or price is not finite."""
        contains = partial(F.array_contains, F.concat("features", "prices"))
        # A null element makes this expression null, which also fails validation.
        all_finite = ~(contains(math.nan) | contains(math.inf) | contains(-math.inf))
        error_message = F.concat_ws(
            " ", F.lit("Incomplete feature row:"), *self.keys, "ts"
        )
        checked_row_no = F.when(all_finite, F.col("row_no")).otherwise(
            F.raise_error(error_message)
        )
        return replace(self, rows=self.rows.withColumn("row_no", checked_row_no))

    def with_positions(self, models_df: DataFrame) -> DataFrame:
        """Add the array indices of each model's ``feature_names`` and target ``region``."""
        return models_df.withColumns(
            {
                "positions": indices_in(F.col("feature_names"), self.feature_names),
                "target": F.array_position(F.lit(list(self.regions)), F.col("region"))
                - 1,
            }
        )

    def select(
        self, feature_names: Sequence[str], regions: Sequence[str] | None = None
    ) -> "Timeline":
        """Select a subset of features and target regions, in the order given."""
        regions = regions or self.regions

        def select_elements(
            array_col: str, names: Sequence[str], all_names: Sequence[str]
        ):
            return F.expr(
                f"array({', '.join(f'{array_col}[{all_names.index(n)}]' for n in names)})"
            )

        selected_df = self.rows.withColumns(
            {
                "features": select_elements(
                    "features", feature_names, self.feature_names
                ),
                "prices": select_elements("prices", regions, self.regions),
            }
        )
        return replace(
            self, rows=selected_df, feature_names=feature_names, regions=regions
        )

    def pairs(self, *split_names: str, validation: bool) -> DataFrame:
        """Return the given splits' feature-label pairs. ``label`` holds each region's future price."""
        df = self.rows.withColumn("split_name", self.split.label(validation))
        df = df.filter(F.col("split_name").isin(*split_names))
        return build_horizon_pairs(df, self.keys, "prices", self.horizons).select(
            *self.keys, "horizon", "split_name", "ts", "features", "label_ts", "label"
        )

    def origins(self) -> DataFrame:
        """Return each series' last row per horizon, with the ``pairs`` schema and a null label."""
        latest_df = self.rows.filter(F.col("row_no") == F.col("n_rows") - 1)
        return latest_df.withColumn(
            "horizon", F.explode(F.lit(list(self.horizons)))
        ).select(
            *self.keys,
            "horizon",
            F.lit("origin").alias("split_name"),
            "ts",
            "features",
            add_time_steps(F.col("ts"), F.col("horizon")).alias("label_ts"),
            F.lit(None).cast("array<double>").alias("label"),
        )

    def held_out(self) -> "Timeline":
        """Return a copy containing only the test rows and each series' last row."""
        return replace(
            self, rows=self.rows.filter(self.split.label().isin("test", "origin"))
        )

    def bundled(self, n_bundles: int) -> DataFrame:
        """Replicate the rows for each ``bundle``, a batch of models fitted or applied in one task."""
        return self.rows.withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1)))
        )

    def blocks(self) -> DataFrame:
        """Assign ``block`` IDs. Each block overlaps the next to include its last pairs' labels."""
        row_no = F.col("row_no")
        first_block = F.floor(
            F.greatest(row_no - max(self.horizons), F.lit(0)) / self.block_rows
        )
        block_ids = F.sequence(first_block, F.floor(row_no / self.block_rows))
        return self.rows.drop("ts").withColumn("block", F.explode(block_ids))

    def block_ids(self) -> DataFrame:
        """Return one row per series and block."""
        row_no = F.col("row_no")
        return self.rows.filter(row_no % self.block_rows == 0).select(
            *self.keys, F.floor(row_no / self.block_rows).alias("block")
        )


class Block:
    """One group of ``Timeline.blocks`` in a task's memory. Pairs are array views, never copies."""

    def __init__(self, group: pa.Table, block_rows: int) -> None:
        group = group.sort_by("row_no")
        first_row_no = group["row_no"][0].as_py()
        self.owned = range(first_row_no, first_row_no + block_rows)
        self.n_rows = group["n_rows"][0].as_py()
        self.features = to_numpy_matrix(group["features"])
        self.prices = to_numpy_matrix(group["prices"])

    def pairs(self, row_range: range, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """Return features and future prices for pairs in ``row_range`` that start in this block."""
        offset = self.owned.start
        start = max(row_range.start, offset) - offset
        stop = max(min(row_range.stop - horizon, self.owned.stop) - offset, start)
        return self.features[start:stop], self.prices[start + horizon : stop + horizon]
