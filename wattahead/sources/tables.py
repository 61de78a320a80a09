"""Input table schemas and the readers shared by all jobs."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import WEATHER_SIGNALS
from wattahead.functions.times import timestamp_ntz_lit
from wattahead.operators.joins import broadcast_if_small
from wattahead.session import size_tasks, set_min_scan_partitions

SCHEMAS = {
    "datasets": """
        dataset_id bigint, market_id bigint, feed string, region string, title string,
        description string, list_price int,
        signals array<struct<signal_name: string, value_type: string>>""",
    "market_readings": """
        dataset_id bigint, ts timestamp_ntz, period_type string, price double,
        scheduled_generation double, received_at timestamp_ntz""",
    "weather_readings": f"""
        dataset_id bigint, ts timestamp_ntz,
        {", ".join(f"{signal} double" for signal in WEATHER_SIGNALS)},
        description string, received_at timestamp_ntz""",
    "api_responses": """
        response_id bigint, dataset_id bigint, period_filter string, start_time timestamp_ntz,
        end_time timestamp_ntz, fetched_at timestamp_ntz, http_status int,
        timestamps array<timestamp_ntz>,
        properties array<struct<signal_name: string, vals: array<string>>>""",
    "csv_files": """
        file_id bigint, market_id bigint, file_name string, received_at timestamp_ntz,
        body string""",
    "snapshot_files": """
        snapshot_id bigint, market_id bigint, kind string, saved_at timestamp_ntz, body string""",
    "upload_requests": """
        upload_id bigint, dataset_id bigint, title string, description string, list_price int,
        column_names array<string>, submitted_at timestamp_ntz""",
    "upload_rows": "upload_id bigint, row_no int, t timestamp_ntz, cells array<double>",
    "forecast_log": """
        run_id bigint, market_id bigint, run_at timestamp_ntz, model_name string, region string,
        origin_ts timestamp_ntz, horizon int, prediction double""",
    "saved_models": """
        model_id bigint, market_id bigint, model_name string, region string, horizon int,
        saved_at timestamp_ntz, feature_names array<string>, intercept double,
        coefficients array<double>,
        trees array<array<struct<feature: int, threshold: double, leaf: double>>>,
        layers array<struct<
            kind: string, weights: array<array<double>>, bias: array<double>, slope: double>>""",
    "public_holidays": "country string, state_code string, holiday_date date, title string",
    "orders": "o_orderkey bigint, o_orderdate timestamp_ntz",
}
DAY_FOLDERS = ("day", "date", "ts_date")
# Up to this size, Spark broadcasts the catalog automatically, so no row count is needed.
_BROADCAST_CATALOG_MAX_BYTES = 64 << 10
# The forecast log is highly repetitive, so it compresses to about four times the rows per byte.
_BYTE_WEIGHTS = {"market_readings": 1, "weather_readings": 1, "forecast_log": 4}
# Target rows per task. With narrow rows, this gives a hash table of tens of megabytes.
TASK_ROWS = 500_000
# Target rows per scan task. Sorting them for a many-partition shuffle takes a few hundred MB.
SCAN_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema.

    Reading a large feed or forecast log also tunes the session's task sizing (see ``size_tasks``).
    """
    location = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(location)
    if name in _BYTE_WEIGHTS:
        size_tasks(spark, _BYTE_WEIGHTS[name] * _stored_bytes(spark, location))
    return df


def estimate_partition_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's partition count: one per ``TASK_ROWS`` rows, and at least one per core.

    Returns 0 if the table fits in a single task, leaving the partition count to Spark.
    Counting rows decodes no columns and, unlike file size, is independent of compression.
    For large tables, also requests one scan task per ``SCAN_ROWS`` rows
    (see ``set_min_scan_partitions``).
    """
    n_rows = read_table(spark, data_dir, name).count()
    if n_rows <= TASK_ROWS:
        return 0
    set_min_scan_partitions(spark, math.ceil(n_rows / SCAN_ROWS))
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list ``path``, ``length`` and ``modificationTime`` without opening any files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def fingerprint(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a hash that changes whenever a file in these tables is added, removed or rewritten."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    files = list_files(spark, *[f"{data_dir}/{name}.parquet" for name in names])
    return files.agg(F.hex(F.zeroifnull(digest))).first()[0]


def scan_readings(
    readings: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    dataset_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Filter readings to the time range ``[start, end)`` and the given datasets.

    Parquet predicate pushdown does not apply to ``timestamp_ntz``. To enable partition pruning,
    partition the feed by the date of ``ts`` in ``day=``, ``date=`` or ``ts_date=`` directories.
    """
    partition_cols = [
        name
        for name, dtype in readings.dtypes
        if name in DAY_FOLDERS and dtype == "date"
    ]
    if start is not None:
        readings = readings.filter(F.col("ts") >= timestamp_ntz_lit(start))
        for partition_col in partition_cols:
            readings = readings.filter(
                F.col(partition_col) >= timestamp_ntz_lit(start).cast("date")
            )
    if end is not None:
        readings = readings.filter(F.col("ts") < timestamp_ntz_lit(end))
        for partition_col in partition_cols:
            readings = readings.filter(
                F.col(partition_col) <= timestamp_ntz_lit(end).cast("date")
            )
    if dataset_ids is not None:
        readings = readings.filter(F.col("dataset_id").isin(list(dataset_ids)))
    return readings


def join_dataset_locations(readings: DataFrame, datasets: DataFrame) -> DataFrame:
    """Join readings to their dataset's market and region, dropping datasets that lack either.

    The catalog grows with the data, so there is no broadcast hint here. If it is too large to
    broadcast, Spark's adaptive skew join splits the partitions of skewed datasets.
    """
    return readings.join(_select_dataset_locations(datasets), "dataset_id")


def read_dataset_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table for ``join_dataset_locations``, to be broadcast if it is small."""
    locations = _select_dataset_locations(read_table(spark, data_dir, "datasets"))
    if (
        _stored_bytes(spark, f"{data_dir}/datasets.parquet")
        <= _BROADCAST_CATALOG_MAX_BYTES
    ):
        return locations
    return broadcast_if_small(locations, locations.count())


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of readings and add each row's market and region."""
    return join_dataset_locations(
        read_table(spark, data_dir, name), read_dataset_locations(spark, data_dir)
    )


def _select_dataset_locations(datasets: DataFrame) -> DataFrame:
    return datasets.select("dataset_id", "market_id", "region").filter(
        F.col("market_id").isNotNull() & F.col("region").isNotNull()
    )


def _stored_bytes(spark: SparkSession, location: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path)
    )
