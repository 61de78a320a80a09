"""Jobs that publish uploaded data and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import MODEL_SELECTION_REGION
from wattahead.operators.selection import best_forecast
from wattahead.plans.accuracy import best_model, read_forecasts
from wattahead.session import materialize, output_dir
from wattahead.sources import records
from wattahead.sources.forecast_archive import ForecastArchive
from wattahead.sources.publisher import Publisher
from wattahead.sources.tables import read_table


def publish_new_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a dataset for each valid new upload and return its values with its catalog entry."""
    publisher = _create_publisher(spark, data_dir, out_dir)
    publisher.create(*_read_uploads(spark, data_dir))
    catalog_entries = publisher.created.read().select(
        "dataset_id", "title", "list_price"
    )
    return (
        publisher.series.read()
        .join(catalog_entries, "dataset_id")
        .select(
            "upload_id",
            "row_no",
            "signal_name",
            *catalog_entries.columns,
            "ts",
            "reading",
        )
    )


def publish_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically append each valid upload to its dataset and return the series table."""
    publisher = _create_publisher(spark, data_dir, out_dir)
    publisher.append(*_read_uploads(spark, data_dir))
    return publisher.series.read()


def encode_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serialize uploaded rows to JSON records and store them for lookup by upload."""
    encoded = materialize(records.encode_records(*_read_uploads(spark, data_dir)))
    path = f"{output_dir(spark, out_dir)}/records"
    records.RecordStore(spark, path, "upload_id bigint, row_no int").add(encoded)
    return encoded


def write_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all logged forecasts by run, then read back and return the archive."""
    archive = ForecastArchive(spark, f"{output_dir(spark, out_dir)}/archive")
    archive.save(read_forecasts(spark, data_dir))
    return archive.read()


def publish_best_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deciding_region: str = MODEL_SELECTION_REGION,
) -> DataFrame:
    """Publish the latest logged forecast from each market's historically most accurate model."""
    best_models = best_model(spark, data_dir).filter(F.col("region") == deciding_region)
    forecasts = read_forecasts(spark, data_dir)
    best_forecasts = materialize(best_forecast(forecasts, best_models))
    run_id = F.col("run_id").cast("string")
    _create_publisher(spark, data_dir, out_dir).publish_forecasts(
        best_forecasts.withColumn("run", run_id)
    )
    return best_forecasts.select(
        *("market_id", "region", "horizon", "model_name"),
        *("run_id", "forecast_ts", "prediction", "score"),
    )


def _create_publisher(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Publisher:
    return Publisher(
        read_table(spark, data_dir, "datasets"), output_dir(spark, out_dir)
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "upload_requests"),
        read_table(spark, data_dir, "upload_rows"),
    )
