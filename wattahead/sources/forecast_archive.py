"""An archive of every model's forecasts, stored as human-readable, spreadsheet-friendly CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.functions.names import series_name
from wattahead.operators.joins import skew_join_summary
from wattahead.sources.batches import BATCH, BatchTable, sanitize_folder_name

_COLUMNS = """
    run_id bigint, model_name string, region string, horizon int, market_id bigint,
    run_at timestamp_ntz, origin_ts timestamp_ntz, forecast_ts timestamp_ntz,
    series_name string, prediction double"""

# Spark's defaults would trim names, drop microseconds and read an empty name as null.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": r"\N",
    "escape": '"',
    "multiLine": "true",
}


class ForecastArchive:
    """Forecasts partitioned by model and run date. Reads return each run's latest version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark,
            path,
            f"{_COLUMNS}, model string, run_date date",
            file_format="csv",
            options=_LOSSLESS_CSV_OPTIONS,
            partition_by=("model", "run_date"),
        )

    def save(self, forecasts: DataFrame) -> None:
        """Upsert complete runs by ``run_id``, leaving other runs unchanged."""
        enriched = forecasts.withColumns(
            {
                "series_name": series_name(F.col("model_name"), F.col("region")),
                "model": sanitize_folder_name(F.col("model_name")),
                "run_date": F.col("run_at").cast("date"),
            }
        )
        self._table.write(enriched.hint("rebalance", *self._table.partition_by))

    def read(
        self, run_id: int | None = None, run_date: date | None = None
    ) -> DataFrame:
        """Read the whole archive or a single run. Pass ``run_date`` for partition pruning."""
        forecasts = self._table.history()
        if run_id is not None:
            forecasts = forecasts.filter(F.col("run_id") == run_id)
        if run_date is not None:
            forecasts = forecasts.filter(F.col("run_date") == run_date)
        if len(self._table.names()) > 1:
            latest_batches = forecasts.groupBy("run_id").agg(F.max(BATCH).alias(BATCH))
            forecasts = skew_join_summary(
                forecasts, latest_batches, ["run_id", BATCH], "left_semi"
            )
        return forecasts.drop(BATCH, *self._table.partition_by)
