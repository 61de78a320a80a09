"""Wall-clock time helpers. Values are ``timestamp_ntz``, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)


class TimestampFormat(NamedTuple):
    """A timestamp regex and the indices of year, month and day among its numeric fields."""

    pattern: str
    date_positions: tuple[int, int, int]


DAY_FIRST = TimestampFormat(
    r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:[0-5]\d)?", (2, 1, 0)
)
YEAR_FIRST = TimestampFormat(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d", (0, 1, 2))
DAY_FIRST_DATE = TimestampFormat(r"\d{1,2}/\d{1,2}/\d{4}", (2, 1, 0))


def timestamp_ntz_lit(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def bucket_start(ts: Column, step: timedelta = HOUR) -> Column:
    """Return the start of the tumbling window ``[start, start + step)`` that contains ``ts``."""
    return F.window(ts, f"{step // timedelta(microseconds=1)} microseconds")["start"]


def add_time_steps(ts: Column, n_steps: Column | int, step: timedelta = HOUR) -> Column:
    """Add ``n_steps`` intervals of length ``step`` to ``ts``."""
    return ts + F.lit(step) * n_steps


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with one-second precision."""
    return (end - start).cast("long") / 3600


def epoch_hours(ts: Column) -> Column:
    """Return the hours since the Unix epoch, for use as a numeric time axis."""
    return hours_between(timestamp_ntz_lit("1970-01-01"), ts)


def parse_timestamp(
    text: Column, layouts: Sequence[TimestampFormat] = (DAY_FIRST, YEAR_FIRST)
) -> Column:
    """Parse a timestamp in any of the given formats. Other text and invalid dates return null."""
    parts = F.split(F.translate(text, "/-:", "   "), " ")

    def parse_field(index: int) -> Column:
        return F.coalesce(F.get(parts, index).try_cast("int"), F.lit(0))

    def parse_with_format(fmt: TimestampFormat) -> Column:
        fields = [parse_field(index) for index in (*fmt.date_positions, 3, 4, 5)]
        is_well_formed = text.rlike(rf"\A{fmt.pattern}\z") & (fields[0] > 0)
        return F.when(is_well_formed, F.try_make_timestamp_ntz(*fields))

    return F.coalesce(*[parse_with_format(fmt) for fmt in layouts])


def iso_text(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with fractional seconds only if non-zero."""
    return F.translate(ts.cast("string"), " ", "T")


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Extract the seven calendar features from a timestamp. ``dayofweek`` is 0 for Monday."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "dayofweek": F.weekday(ts),
        "dayofyear": F.dayofyear(ts),
        "is_quarter_end": (F.month(ts) % 3 == 0) & (ts.cast("date") == F.last_day(ts)),
        "hour": F.hour(ts),
    }
