"""Stored history service responses, each with a timestamp array and one string array per signal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import RESPONSE_ROW_CAP
from wattahead.functions.arrays import length
from wattahead.functions.numbers import parse_number
from wattahead.sources.batches import BatchTable, KeyedTable

# Signals that hold text rather than measurements.
TEXT_SIGNALS = ("periodType", "description")

# Maps the service's weather signal names to column names.
WEATHER_SIGNAL_ALIASES = {
    "temperature": "temperature",
    "rainProb": "rain_prob",
    "windSpeed": "wind_speed",
    "windDirection": "wind_direction",
    "cloudCover": "cloud_cover",
    "pressure": "pressure",
}

# The period type used when the request had no period filter.
ALL_PERIODS = "all"

READING_KEY = ("dataset_id", "period_type", "signal_name", "ts")
FETCH_ORDER = ("fetched_at", "response_id")
_REJECTED_STATUSES = ("failed", "capped", "ragged")


def classify_response(row_cap: int = RESPONSE_ROW_CAP) -> Column:
    """Classify a response as ``failed``, ``capped``, ``ragged``, ``empty`` or ``ok``.

    A response with exactly ``row_cap`` rows counts as capped, since it may have been truncated.
    """
    properties = F.col("properties")
    n_timestamps = F.array_size("timestamps")
    is_ragged = F.exists(
        properties, lambda p: ~F.array_size(p["vals"]).eqNullSafe(n_timestamps)
    )
    return (
        F.when(
            (F.col("http_status") != 200) | n_timestamps.isNull() | properties.isNull(),
            "failed",
        )
        .when(n_timestamps >= row_cap, "capped")
        .when(is_ragged, "ragged")
        .when(n_timestamps == 0, "empty")
        .otherwise("ok")
    )


def audit_responses(responses: DataFrame, row_cap: int = RESPONSE_ROW_CAP) -> DataFrame:
    """Classify each response and, if it is rejected, report the time range to refetch."""
    is_rejected = F.col("verdict").isin(*_REJECTED_STATUSES)
    truncated_at = F.when(F.col("verdict") == "capped", F.array_max("timestamps"))
    return responses.withColumn("verdict", classify_response(row_cap)).select(
        "response_id",
        "dataset_id",
        length(F.col("timestamps")).alias("n_timestamps"),
        "verdict",
        F.when(is_rejected, F.coalesce(truncated_at, "start_time")).alias(
            "refetch_from"
        ),
        F.when(is_rejected, F.col("end_time")).alias("refetch_to"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one numeric reading per response, signal and timestamp."""
    return (
        responses.filter(~classify_response().isin(*_REJECTED_STATUSES))
        .select("*", F.inline(_drop_first(F.col("properties"))))
        .filter(~F.col("signal_name").isin(*TEXT_SIGNALS))
        .select(
            "dataset_id",
            F.coalesce("period_filter", F.lit(ALL_PERIODS)).alias("period_type"),
            "signal_name",
            *FETCH_ORDER,
            F.inline(F.arrays_zip("timestamps", "vals")).alias("ts", "text"),
        )
        .filter(F.col("ts").isNotNull())
        .groupBy(*READING_KEY, *FETCH_ORDER)
        .agg(F.avg(parse_number(F.col("text"))).alias("reading"))
    )


def list_signals(datasets: DataFrame, responses: DataFrame) -> DataFrame:
    """List every signal registered in the catalog or received in a successful response."""
    registered = datasets.select("dataset_id", F.inline("signals"))
    received = responses.filter(F.col("http_status") == 200).select(
        "dataset_id",
        F.explode(F.array_distinct(_drop_first(F.col("properties.signal_name")))).alias(
            "signal_name"
        ),
        *FETCH_ORDER,
    )
    return (
        registered.unionByName(received, allowMissingColumns=True)
        .filter(F.col("signal_name").isNotNull())
        .groupBy("dataset_id", "signal_name")
        .agg(
            F.bool_or(F.col("response_id").isNull()).alias("registered"),
            F.min("value_type").alias("value_type"),
            F.count("response_id").alias("n_responses"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


class ResponseStore:
    """A store of decoded readings that keeps the latest fetch per key, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = KeyedTable(
            spark,
            f"{path}/readings",
            "dataset_id bigint, period_type string, signal_name string, ts timestamp_ntz, "
            "reading double, response_id bigint, fetched_at timestamp_ntz",
            key=READING_KEY,
            precedence=FETCH_ORDER,
            compact_by=READING_KEY,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            "response_id bigint, dataset_id bigint, reason string, "
            "refetch_from timestamp_ntz, refetch_to timestamp_ntz",
            key=["response_id"],
        )
        self._ledger = BatchTable(
            spark, f"{path}/loaded", "response_id bigint", compact_by=["response_id"]
        )

    def load(self, responses: DataFrame) -> None:
        """Upsert valid responses and quarantine the rest, skipping any already loaded."""
        responses = responses.join(self._ledger.read(), "response_id", "left_anti")
        if responses.select("response_id").isEmpty():
            return
        rejected = audit_responses(responses).filter(
            F.col("verdict").isin(*_REJECTED_STATUSES)
        )
        self.quarantine.write(rejected.withColumnRenamed("verdict", "reason"))
        self.readings.write(decode_responses(responses))
        self._ledger.write(responses)


def _drop_first(properties: Column) -> Column:
    # The first property in a response is never a signal.
    return F.slice(properties, 2, length(properties))
