"""Training run context: timestamp, output directory and the feature table shared by its models."""

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import ACTUAL, FEATURES, HORIZONS
from wattahead.functions.times import timestamp_ntz_lit
from wattahead.operators.features import Filler, fill_and_drop_incomplete
from wattahead.operators.gaps import fill_columns
from wattahead.operators.splits import Split
from wattahead.operators.timeline import Timeline
from wattahead.plans.features import join_feeds, snapshot
from wattahead.session import output_dir
from wattahead.sources.batches import BatchTable, save_if_absent
from wattahead.sources.tables import fingerprint, read_table

_FEATURE_SCHEMA = """
    market_id bigint, ts timestamp_ntz, features array<double>, prices array<double>,
    row_no bigint, n_rows bigint"""

FEED_TABLES = ("datasets", "market_readings", "weather_readings")


class FeatureSource(NamedTuple):
    """Specification for building a run's complete table of prices and ``feature_names``.

    ``build`` takes the session and the input directory, and reads only ``tables``. A saved feature
    table is reused as long as those tables and ``name`` are unchanged.
    """

    name: str
    build: Callable[[SparkSession, str], DataFrame]
    feature_names: Sequence[str] = FEATURES
    tables: Sequence[str] = FEED_TABLES


def feature_source_from_feeds(
    period_type: str | None = ACTUAL,
    own_anchors: bool = False,
    fill: Filler = fill_columns,
) -> FeatureSource:
    """Create a feature source from the raw feeds.

    With ``own_anchors``, each feed is aligned to the timestamps of its own anchor region.
    """

    def build(spark: SparkSession, data_dir: str) -> DataFrame:
        unfilled = (join_feeds if own_anchors else snapshot)(
            spark, data_dir, period_type
        )
        return fill_and_drop_incomplete(unfilled, fill)

    return FeatureSource(repr((period_type, own_anchors, fill.__name__)), build)


def get_latest_arrival_time(spark: SparkSession, data_dir: str) -> datetime:
    """Return the latest ``received_at`` across both feeds, used as a run's as-of time."""
    market, weather = (
        read_table(spark, data_dir, table).select("received_at")
        for table in ("market_readings", "weather_readings")
    )
    return market.union(weather).agg(F.max("received_at")).first()[0] or datetime(
        1970, 1, 1
    )


def run_folder(out_dir: str, run_at: datetime) -> str:
    """Return the output directory for a run."""
    return f"{out_dir}/runs/{run_at:%Y%m%dT%H%M%S}"


class Run:
    """A new or resumed training run. Features are built, validated and saved once, at the start.

    ``run_at`` defaults to the latest arrival time, and output paths also depend on a fingerprint of
    the input files. Rerunning a command therefore resumes the run if the inputs are unchanged, and
    starts a new one otherwise.

    ``period_type`` filters the target prices; None includes all period types. ``same_time`` selects
    features by their correlation with the same hour's price instead of the future price. ``source``
    overrides the default feature table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        run_at: datetime | None = None,
        horizons: Sequence[int] = HORIZONS,
        split: Split = Split(),
        period_type: str | None = ACTUAL,
        same_time: bool = False,
        source: FeatureSource | None = None,
    ) -> None:
        if not horizons or min(horizons) < 1:
            raise ValueError(f"Horizons must be at least 1, not {list(horizons)}")
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = output_dir(spark, out_dir)
        self.run_at = run_at or get_latest_arrival_time(spark, data_dir)
        self.same_time = same_time
        horizons = tuple(sorted(set(horizons)))
        source = source or feature_source_from_feeds(period_type)
        input_fingerprint = fingerprint(spark, data_dir, source.tables)
        self._settings = horizons, split, same_time, source.name, input_fingerprint

        timeline_kwargs = {
            "feature_names": source.feature_names,
            "horizons": horizons,
            "split": split,
        }
        features = BatchTable(spark, self.folder("features"), _FEATURE_SCHEMA)
        if not features.names():
            features.write(
                Timeline.of(source.build(spark, data_dir), **timeline_kwargs)
                .validated()
                .rows
            )
        self.timeline = Timeline(features.read(), **timeline_kwargs)

    def folder(self, name: str, *settings: object) -> str:
        """Return the directory for a named output, suffixed with a hash of the settings."""
        digest = hashlib.sha256(repr((*self._settings, *settings)).encode()).hexdigest()
        return f"{run_folder(self.out_dir, self.run_at)}/{name}-{digest[:8]}"

    def save(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` with a ``run_at`` column unless the output exists, then read it back."""
        return save_if_absent(
            df.withColumn("run_at", timestamp_ntz_lit(self.run_at)), path
        ).drop("run_at")
