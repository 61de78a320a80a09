"""Append-only output tables with idempotent writes, for restartable jobs.

A table is a directory of standard Spark outputs, one per named batch. A batch is committed once
Spark writes its ``_SUCCESS`` marker, so it becomes visible atomically, and rewriting a committed
batch name is a no-op. Files are never overwritten or deleted, which makes this safe on object
stores and with concurrent readers. Each table supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattahead.operators.windows import keep_latest_per_key

log = logging.getLogger(__name__)

# Partition column that identifies the batch. Its values sort in write order.
BATCH = "batch"
_COMPACTED = "compacted."
# Compaction advances the batch number to the next multiple of this, so later batches share its prefix.
_GENERATION = 10**6


class _Batch(NamedTuple):
    number: int
    folder: str


@dataclass(frozen=True)
class BatchTable:
    """An append-only table written in named, atomic batches.

    If ``compact_by`` is set, the table is compacted and sorted by those columns after every
    ``compact_after`` batches.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str = field(default="parquet", kw_only=True)
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    partition_by: Sequence[str] = field(default=(), kw_only=True)
    compact_by: Sequence[str] = field(default=(), kw_only=True)
    compact_after: int = field(default=16, kw_only=True)

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            object.__setattr__(self, "schema", StructType.fromDDL(self.schema))

    def names(self) -> list[str]:
        """Return the names of committed batches, oldest first, excluding compactions."""
        return [name for name in self._finished() if not name.startswith(_COMPACTED)]

    def has(self, name: str) -> bool:
        """Return whether the named batch is committed."""
        return name in self._finished(f"*-{name}")

    def write(self, rows: DataFrame, name: str | None = None) -> str:
        """Append ``rows`` as a batch unless ``name`` is already committed, and return the name."""
        name = name or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(
                f"A batch name must be usable as a folder name, not {name!r}"
            )
        if self.has(name):
            log.info("Skipping batch %s of %s, which is finished", name, self.path)
            return name
        active_batches = self._live()
        batch_number = active_batches[-1].number + 1 if active_batches else 0
        if name.startswith(_COMPACTED):
            batch_number = (batch_number // _GENERATION + 1) * _GENERATION
        elif self.compact_by and len(active_batches) > self.compact_after:
            self.compact(self.compact_by)
            return self.write(rows, name)
        # Each attempt has its own directory, so partial output from a failed write is never read.
        batch_dir = (
            f"{self.path}/{BATCH}={batch_number:012d}-{uuid.uuid4().hex[:8]}-{name}"
        )
        log.info("Writing %s", batch_dir)
        (
            rows.select(*self.schema.names)
            .write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(batch_dir)
        )
        return name

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.history().drop(BATCH)

    def read_batch(self, name: str) -> DataFrame:
        """Read a single batch by name."""
        return self._load([self.folder_of(name)]).drop(BATCH)

    def folder_of(self, name: str) -> str:
        """Return the directory of a committed batch."""
        return self._finished(f"*-{name}")[name].folder

    def history(self) -> DataFrame:
        """Read all rows from the latest compaction onward, including the ``batch`` column."""
        return self._load([batch.folder for batch in self._live()])

    def since(self, name: str) -> Column:
        """Return a predicate matching ``history`` rows written by this batch or a later one."""
        return F.col(BATCH) >= self.folder_of(name).rpartition("=")[2]

    def compact(self, cluster_by: Sequence[str]) -> None:
        """Rewrite the table as one sorted batch. Subsequent reads skip the older data files."""
        sorted_df = (
            self.read()
            .repartitionByRange(*cluster_by)
            .sortWithinPartitions(*cluster_by)
        )
        self.write(sorted_df, _COMPACTED + uuid.uuid4().hex)

    def _live(self) -> list[_Batch]:
        """List the latest compaction and later batches, without checking older batches' markers."""
        compactions = self._finished(f"*-{_COMPACTED}*").values()
        generation = max(
            (batch.number // _GENERATION for batch in compactions), default=0
        )
        return list(self._finished(f"{generation:06d}*").values())

    def _finished(self, pattern: str = "*") -> dict[str, _Batch]:
        markers = self._glob(f"{self.path}/{BATCH}={pattern}/_SUCCESS")
        committed = {}
        for dir_name in sorted(
            marker.getPath().toString().split("/")[-2] for marker in markers
        ):
            batch_number, _, name = dir_name.removeprefix(f"{BATCH}=").split("-", 2)
            committed[name] = _Batch(int(batch_number), f"{self.path}/{dir_name}")
        return committed

    def _glob(self, pattern: str) -> Sequence:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        return (
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
            or ()
        )

    def _load(self, batch_dirs: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(BATCH, "string")
        # An empty batch has no subdirectories for Spark to discover partition columns from.
        if not any(
            not self.partition_by or self._glob(f"{path}/*=*") for path in batch_dirs
        ):
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )
        return (
            reader.option("basePath", self.path)
            .load(list(batch_dirs))
            .select(*schema.names)
        )


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A table deduplicated by ``key`` on read, so that writing a batch is an upsert.

    The row with the highest ``precedence`` values is kept, with ties broken by the latest batch.
    Set ``unique_batches`` only if the writer guarantees that keys are unique within each batch.
    """

    key: Sequence[str]
    precedence: Sequence[str] = ()
    unique_batches: bool = field(default=False, kw_only=True)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current row for each key.

        ``key_filter`` runs before deduplication, so it must keep or drop all versions of a key.
        """
        batch_dirs = [batch.folder for batch in self._live()]
        df = (
            self._load(batch_dirs)
            if key_filter is None
            else key_filter(self._load(batch_dirs))
        )
        if self.unique_batches and len(batch_dirs) <= 1:
            return df.drop(BATCH)
        if self.unique_batches and key_filter is None:
            # Keys are not skewed, so sorting each split to deduplicate map-side would waste memory.
            df = df.repartition(*self.key)
        return keep_latest_per_key(df, self.key, [*self.precedence, BATCH]).drop(BATCH)


def save_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` unless an earlier attempt committed at ``path``, and read the result back."""
    table = BatchTable(rows.sparkSession, path, rows.schema)
    return table.read_batch(table.write(rows, "all"))


def save_version(rows: DataFrame, path: str, **table_kwargs) -> DataFrame:
    """Write ``rows`` as a new full version, keeping earlier versions, and read it back."""
    table = BatchTable(rows.sparkSession, path, rows.schema, **table_kwargs)
    return table.read_batch(table.write(rows))


def sanitize_folder_name(value: Column) -> Column:
    """Sanitize a string for use as a partition directory name on any file system."""
    return F.regexp_replace(value, r"[^\w.-]|\A\z", "_").substr(1, 200)
