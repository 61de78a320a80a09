"""Helpers to build small tables and to compare results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from wattahead.sources.batches import BatchTable

START = datetime(2019, 11, 11)


def at(hours: float) -> datetime:
    """A time so many hours after Monday, 11 November 2019."""
    return START + timedelta(hours=hours)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Some or all columns of a small result, sorted, as plain tuples."""
    chosen = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in chosen.orderBy(*range(1, len(chosen.columns) + 1)).collect()
    ]


def values(df: DataFrame, column: str, order: str = "ts") -> list:
    """One column of a small result, in order."""
    return [row[column] for row in df.orderBy(order).collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """A result as pandas."""
    return df.toArrow().to_pandas()


def error_ratio(result: pd.DataFrame) -> float:
    """A backtest's median absolute error as a share of its baseline's."""
    errors = result[["prediction", "baseline"]].sub(result.label, axis=0).abs().median()
    return errors.prediction / errors.baseline


def list_batch_dirs(out_dir: str, table: str) -> list[Path]:
    """The finished batches of every table of that name under a folder."""
    return sorted(
        marker.parent for marker in Path(out_dir).rglob(f"{table}/batch=*/_SUCCESS")
    )


@contextmanager
def stop_at_write(
    table: str, batch: str | None = None, after: bool = False
) -> Iterator[None]:
    """Expect a job to fail just before, or just after, it writes a batch of the named table."""
    write = BatchTable.write

    def failing(self, rows, name=None):
        if Path(self.path).name != table or batch not in (None, name):
            return write(self, rows, name)
        if after:
            write(self, rows, name)
        raise RuntimeError("stopped by the test")

    with patch.object(BatchTable, "write", failing):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB over the tables in a folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert equal columns, types and rows, in any order, with doubles up to summation noise."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right), name


def _sort_table(table: pa.Table) -> pa.Table:
    doubles = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    exact = [
        f.name for f in table.schema if f.name not in doubles and not f.type.num_fields
    ]
    keys = {name: table[name] for name in exact}
    keys |= {name: pc.round(table[name], 7) for name in doubles}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
