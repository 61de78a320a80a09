"""Regional CSV exports, named ``electricity-<REGION>.csv`` or ``weather-<REGION>.csv``.

Headers cannot be trusted, so the first line is skipped and fields are taken by position.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType

from wattahead.domain import MARKET_SIGNALS, WEATHER_SIGNALS
from wattahead.functions.numbers import parse_number
from wattahead.functions.times import parse_timestamp
from wattahead.sources.batches import BatchTable
from wattahead.sources.text import split_fields, split_lines


def _feed_schema(signals: Sequence[str]) -> StructType:
    signal_fields = [StructField(signal, DoubleType()) for signal in signals]
    return StructType([StructField("ts", TimestampNTZType()), *signal_fields])


FEED_SCHEMAS = {
    "electricity": _feed_schema(MARKET_SIGNALS),
    "weather": _feed_schema(WEATHER_SIGNALS),
}
_FILE_NAME = rf"\A({'|'.join(FEED_SCHEMAS)})-([A-Z]+)\.csv\z"
_SIGNALS = MARKET_SIGNALS + WEATHER_SIGNALS
_DIAGNOSTIC_COLUMNS = ("file_name", "line_no", "line", "reason")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``file_name, body`` rows into one row per data line, passing other columns through.

    Rejected lines have a ``reason`` and keep their raw text. A file with an unrecognized name
    produces a single rejected row.
    """
    feed, fields = F.col("feed"), F.col("fields")
    is_known_feed = feed.isNotNull()
    expected_field_count = F.coalesce(
        *[F.when(feed == f, len(schema)) for f, schema in FEED_SCHEMAS.items()]
    )
    signal_columns = [
        F.when(feed == f, parse_number(F.get(fields, position))).alias(signal)
        for f, schema in FEED_SCHEMAS.items()
        for position, signal in enumerate(schema.names[1:], start=1)
    ]
    reason = (
        F.when(feed.isNull(), "unknown_file")
        .when(F.array_size(fields) != expected_field_count, "field_count")
        .when(F.col("ts").isNull(), "invalid_time")
    )
    passthrough_columns = files.drop("file_name", "body").columns
    return (
        _add_feed_and_region(files)
        .select(
            "*",
            F.posexplode_outer(F.when(is_known_feed, split_lines(F.col("body")))).alias(
                "at", "line"
            ),
        )
        .filter(~F.col("at").eqNullSafe(0))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("ts", parse_timestamp(F.trim(fields[0])))
        .withColumn("reason", reason)
        .select(
            *passthrough_columns,
            *("feed", "region", "ts"),
            *signal_columns,
            "file_name",
            (F.col("at") + 1).alias("line_no"),
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
        )
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid readings from ``parse_files`` output, without the diagnostic columns."""
    return parsed.filter(F.col("reason").isNull()).drop(*_DIAGNOSTIC_COLUMNS)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of raw exports as ``file_name, body`` rows for ``parse_files``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )


class CsvLandingZone:
    """A landing zone with raw exports partitioned by feed, a file manifest and parsed lines.

    Each staged line is prefixed with its file ID, market, region and line number, so that many
    small exports can be combined into one CSV file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._inbox = BatchTable(
            spark,
            f"{path}/inbox",
            "line string, feed string",
            file_format="text",
            partition_by=("feed",),
        )
        manifest_schema = (
            "file_id bigint, market_id bigint, file_name string, feed string"
        )
        self._ledger = BatchTable(spark, f"{path}/files", manifest_schema)
        # Accepted and rejected lines are written in the same batch, so each file loads atomically.
        self._lines = BatchTable(
            spark,
            f"{path}/lines",
            "file_id bigint, market_id bigint, feed string, region string, ts timestamp_ntz, "
            + "".join(f"{signal} double, " for signal in _SIGNALS)
            + "line_no int, line string, reason string, status string",
            partition_by=("status",),
        )

    def deliver(self, files: DataFrame) -> None:
        """Stage files that are not yet in the manifest. The manifest write commits the batch."""
        new_files = _add_feed_and_region(
            files.join(self._ledger.read().select("file_id"), "file_id", "left_anti")
        )
        if new_files.select("file_id").isEmpty():
            return
        lines = new_files.filter(F.col("feed").isNotNull()).select(
            "*", F.posexplode(split_lines(F.col("body"))).alias("at", "text")
        )
        prefix = [F.concat_ws("", name) for name in ("file_id", "market_id", "region")]
        prefixed_lines = lines.withColumn(
            "line", F.concat_ws(",", *prefix, F.col("at") + 1, "text")
        )
        self._ledger.write(new_files, self._inbox.write(prefixed_lines))

    def load(self) -> None:
        """Incrementally parse staged batches, skipping those that are already loaded."""
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        for batch_name in set(self._ledger.names()) - set(self._lines.names()):
            batch_dir = self._inbox.folder_of(batch_name)
            feeds = (
                self._ledger.read_batch(batch_name)
                .agg(F.collect_set("feed"))
                .first()[0]
            )
            feed_dfs = [
                self._read_feed(f"{batch_dir}/feed={feed}", feed) for feed in feeds
            ]
            self._lines.write(
                reduce(union_by_name, feed_dfs, self._lines.read().limit(0)), batch_name
            )

    def readings(self) -> DataFrame:
        """Return the accepted readings from all loaded files."""
        return (
            self._lines.read()
            .filter(F.col("status") == "accepted")
            .drop("status", *_DIAGNOSTIC_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return rejected lines and unrecognized files, with the reason and source file name."""
        files = self._ledger.read()
        rejected = self._lines.read().filter(F.col("status") == "quarantined")
        unknown_files = files.filter(F.col("feed").isNull()).withColumn(
            "reason", F.lit("unknown_file")
        )
        return (
            rejected.join(files.select("file_id", "file_name"), "file_id")
            .unionByName(unknown_files, allowMissingColumns=True)
            .select("file_id", "market_id", *_DIAGNOSTIC_COLUMNS)
        )

    def _read_feed(self, path: str, feed: str) -> DataFrame:
        """Read a feed as strings and then parse it, since Spark would accept ``1d`` as a number."""
        ts_column, *signals = fields = FEED_SCHEMAS[feed].names
        schema = "file_id bigint, market_id bigint, region string, line_no int, "
        schema += "".join(f"{name} string, " for name in fields) + "malformed string"
        options = {
            "quote": "",
            "lineSep": "\n",
            "columnNameOfCorruptRecord": "malformed",
        }
        raw_df = self._inbox.spark.read.schema(schema).options(**options).csv(path)
        raw_line = F.coalesce(
            F.get(F.split("malformed", ",", 5), 4),
            F.array_join(F.array(*fields), ",", null_replacement=""),
        )
        ts = parse_timestamp(F.trim(ts_column))
        reason = F.when(F.col("malformed").isNotNull(), "field_count")
        parsed_df = raw_df.filter(F.col("line_no") > 1).withColumns(
            {
                "feed": F.lit(feed),
                "line": raw_line,
                "reason": reason.when(ts.isNull(), "invalid_time"),
            }
            | {ts_column: ts}
            | {signal: parse_number(F.col(signal)) for signal in signals}
        )
        is_valid = F.col("reason").isNull()
        status = F.when(is_valid, "accepted").otherwise("quarantined")
        return parsed_df.withColumns(
            {"line": F.when(~is_valid, F.col("line")), "status": status}
        )


def _add_feed_and_region(files: DataFrame) -> DataFrame:
    """Add ``feed`` and ``region`` parsed from the file name, or nulls if it is unrecognized."""

    def extract_group(group: int) -> Column:
        return F.nullif(F.regexp_extract("file_name", _FILE_NAME, group), F.lit(""))

    return files.withColumns({"feed": extract_group(1), "region": extract_group(2)})
