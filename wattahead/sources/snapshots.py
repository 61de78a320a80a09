"""CSV snapshots of the feature table: a header, then one row per hour with the timestamp first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.domain import REGIONS, TARGETS
from wattahead.functions.arrays import indices_in
from wattahead.functions.names import quoted, regional_name
from wattahead.functions.numbers import parse_number
from wattahead.functions.times import YEAR_FIRST, parse_timestamp
from wattahead.operators.features import MARKET_KEY, split_targets
from wattahead.operators.joins import skew_join_summary
from wattahead.operators.windows import compute_running_totals
from wattahead.sources.batches import save_version
from wattahead.sources.responses import WEATHER_SIGNAL_ALIASES
from wattahead.sources.text import split_fields, split_lines

KINDS = ("features", "targets")
HISTORY_KEY = ("market_id", "kind")
_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

# Maps the feature names used in older downloads to current column names.
_SAVED_SIGNALS = {
    "scheduledGeneration": "scheduled_generation",
    **WEATHER_SIGNAL_ALIASES,
}
SAVED_FEATURES = tuple(
    regional_name(name, r) for name in _SAVED_SIGNALS.values() for r in REGIONS
)
_SAVED_HEADERS = [f"targets:price_{region}" for region in REGIONS] + [
    f"features:{source_name}_{region}"
    for source_name in _SAVED_SIGNALS
    for region in REGIONS
]


def write_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Write features and targets as two CSV tables, then read them back and join them."""
    split_dfs = split_targets(
        snapshot.sortWithinPartitions(*MARKET_KEY, "ts"), MARKET_KEY
    )
    features, targets = (
        save_version(df, f"{path}/{kind}", file_format="csv", options=_CSV_OPTIONS)
        for kind, df in zip(KINDS, split_dfs)
    )
    return features.join(targets, [*MARKET_KEY, "ts"]).selectExpr(
        *map(quoted, snapshot.columns)
    )


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Parse files into one row per data line, with its ``fields`` and a ``reason`` if invalid."""
    lines, fields = F.col("lines"), F.col("fields")
    reason = F.when(F.array_size(fields) != F.col("width"), "field_count").when(
        F.col("ts").isNull(), "invalid_time"
    )
    return (
        files.withColumn("lines", split_lines(F.col("body")))
        .withColumn("width", F.array_size(split_fields(lines[0])))
        .select(
            *HISTORY_KEY,
            "snapshot_id",
            "width",
            F.posexplode(lines).alias("at", "line"),
        )
        .filter(F.col("at") > 0)
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("ts", parse_timestamp(fields[0], [YEAR_FIRST]))
        .withColumns({"line_no": F.col("at") + 1, "reason": reason})
        .select(*HISTORY_KEY, "snapshot_id", "line_no", "ts", "fields", "reason")
    )


def union_snapshots(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the valid ``lines`` for each market and kind by column name, in long format.

    Each line gets every column found in any header for its market and kind, with nulls for
    columns missing from its own file. Overlapping hours are not deduplicated.
    """
    headers = files.select(*HISTORY_KEY, "snapshot_id", _header_names().alias("own"))
    # One array per market and kind, bounded by the number of columns in the merged schema.
    merged_headers = (
        headers.select(*HISTORY_KEY, F.explode("own").alias("name"))
        .groupBy(*HISTORY_KEY)
        .agg(F.collect_set("name").alias("names"))
    )
    columns = F.transform(
        "names",
        lambda name: F.struct(
            name.alias("column_name"),
            F.nullifzero(F.array_position("own", name)).cast("int").alias("position"),
        ),
    )
    column_positions = skew_join_summary(headers, merged_headers, HISTORY_KEY).select(
        "snapshot_id", columns.alias("columns")
    )
    valid_lines = lines.filter(F.col("reason").isNull())
    timestamps = (
        valid_lines.select(*HISTORY_KEY, "ts")
        .distinct()
        .withColumn("ts_rank", F.lit(1))
    )
    return (
        valid_lines.join(
            compute_running_totals(timestamps, HISTORY_KEY, ["ts_rank"]),
            [*HISTORY_KEY, "ts"],
        )
        .join(column_positions, "snapshot_id")
        .select("*", F.inline("columns"))
        .withColumn("reading", parse_number(F.get("fields", "position")))
        .select(*HISTORY_KEY, "snapshot_id", "ts", "ts_rank", "column_name", "reading")
    )


def extend(current: DataFrame, files: DataFrame) -> DataFrame:
    """Backfill the ``current`` snapshot's prices and ``SAVED_FEATURES`` from older files.

    Each missing value is filled from the latest file that has a reading for it, averaging any
    duplicates in that file. ``is_restored`` flags timestamps found only in the older files.
    """
    column_names = (*TARGETS, *SAVED_FEATURES)
    qualified_headers = F.transform(
        _header_names(), lambda name: F.concat_ws(":", "kind", name)
    )
    column_positions = files.select(
        "snapshot_id",
        "saved_at",
        indices_in(qualified_headers, _SAVED_HEADERS).alias("positions"),
    )
    valid_lines = (
        parse_snapshots(files)
        .filter(F.col("reason").isNull())
        .join(column_positions, "snapshot_id")
    )
    reading_key = [*MARKET_KEY, "ts", "position"]
    historical = (
        valid_lines.select("*", F.posexplode("positions").alias("field", "position"))
        .withColumn("reading", parse_number(F.get("fields", F.col("field") + 1)))
        .filter("position IS NOT NULL AND reading IS NOT NULL")
        .groupBy(*reading_key, "saved_at", "snapshot_id")
        .agg(F.avg("reading").alias("reading"))
        .groupBy(*reading_key)
        .agg(F.max_by("reading", F.struct("saved_at", "snapshot_id")).alias("reading"))
        .groupBy(*MARKET_KEY, "ts")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "reading"))).alias(
                "saved"
            )
        )
    )
    joined = current.withColumn("is_current", F.lit(True)).join(
        historical, [*MARKET_KEY, "ts"], "full"
    )
    backfill_exprs = [
        f"coalesce({name}, saved[{i}]) AS {name}" for i, name in enumerate(column_names)
    ]
    return joined.selectExpr(
        *MARKET_KEY, "ts", *backfill_exprs, "is_current IS NULL AS is_restored"
    )


def _header_names() -> Column:
    header = split_fields(F.regexp_extract("body", r"\A([^\n]*?)(\r?\n|\z)", 1))
    return F.slice(header, 2, F.array_size(header))
