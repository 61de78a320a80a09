"""Split unquoted CSV text without the inference and repairs that Spark's CSV reader applies."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(body: Column) -> Column:
    """Split text on LF or CRLF. A trailing newline does not produce an extra empty line."""
    lines = F.split(body, r"\r?\n")
    return F.slice(lines, 1, F.array_size(lines) - body.endswith("\n").cast("int"))


def split_fields(line: Column) -> Column:
    """Split a line at every comma, keeping empty fields."""
    return F.split(line, ",")
