"""File stream sources for the live feeds, and helpers that apply their micro-batches to a table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattahead.session import size_tasks
from wattahead.sources.batches import BatchTable
from wattahead.sources.tables import SCHEMAS, fingerprint, list_files, read_table

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "market_readings": "received_at",
    "weather_readings": "received_at",
    "forecast_log": "run_at",
}

MAX_BATCH_BYTES = 64 << 30
_LANDING_FILE_BYTES = 128 << 20


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table's Parquet files from a directory, regardless of file age."""
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**options)
    return reader.parquet(source_dir, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    out_dir: str,
    min_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a stored table in size-limited micro-batches. Later calls pick up newly added data.

    A directory is streamed in place. A single file cannot be, so its rows are staged under
    ``out_dir``, range-partitioned by arrival time. If it is replaced, only new rows are staged.
    """
    source_path = f"{data_dir}/{table_name}.parquet"
    landing_table = BatchTable(
        spark, f"{out_dir}/arrivals/{table_name}", SCHEMAS[table_name]
    )

    def get_file_stats(path: str) -> tuple[int, bool]:
        is_single_file = F.bool_and(F.col("path").endswith(f"/{table_name}.parquet"))
        return (
            list_files(spark, path)
            .agg(F.zeroifnull(F.sum("length")), is_single_file)
            .first()
        )

    n_bytes, is_single_file = get_file_stats(source_path)
    if is_single_file or landing_table.names():
        n_files = max(min_batches, math.ceil(n_bytes / _LANDING_FILE_BYTES))
        new_rows = _repartition_by_arrival(
            read_table(spark, data_dir, table_name), landing_table, table_name, n_files
        )
        landing_table.write(new_rows, fingerprint(spark, data_dir, [table_name]))
        batch_dirs = [
            landing_table.folder_of(name).rpartition("/")[2]
            for name in landing_table.names()
        ]
        source_path = f"{landing_table.path}/{{{','.join(batch_dirs)}}}"
        n_bytes, _ = get_file_stats(source_path)
    size_tasks(spark, n_bytes)
    return read_stream(
        spark, source_path, table_name, min(n_bytes // min_batches + 1, max_batch_bytes)
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(df, batch_name)`` on each micro-batch.

    Resumes from the checkpoint in ``out_dir``. The query stops once all available data is
    processed, unless ``every`` sets a processing-time trigger interval.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, f"stream-{batch_id}")
        )
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None], out_dir: str
) -> None:
    """Process all data that has arrived since the last checkpoint, blocking until done."""
    start(stream, process_batch, out_dir).awaitTermination()


def _repartition_by_arrival(
    df: DataFrame, landing_table: BatchTable, table_name: str, n_files: int
) -> DataFrame:
    # The position breaks ties, so rows with the same arrival time (even duplicates) can span files.
    if landing_table.names():
        new_rows = df.select(landing_table.schema.names).exceptAll(landing_table.read())
        df = new_rows.withColumn("position", F.xxhash64(*new_rows.columns))
    else:
        df = df.withColumn("position", F.col("_metadata.row_index"))
    return df.repartitionByRange(n_files, ARRIVAL_TIME_COLUMNS[table_name], "position")
