"""Find, slice and replace text spans using built-in Spark functions.

Offsets are zero-based code point positions, and span ends are exclusive. Runtime is linear in the
text length, up to a logarithmic factor, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, index: Column) -> Column:
            return F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            )

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)).cast("int"))
        strides = F.transform(powers, lambda power: F.pow(2, power).cast("int"))
        return F.aggregate(strides, array, scan_step)

    return bind(values, scan)


def find_spans(text: Column, pattern: str | Column) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    The pattern must not match the empty string. End offsets are the cumulative lengths of the
    matches and the gaps that precede them.
    """
    pattern = F.lit(pattern)

    def locate_matches(matches: Column) -> Column:
        def segment_lengths(gaps: Column) -> Column:
            return F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )

        def to_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return F.zip_with(
            matches,
            prefix_scan(bind(gaps, segment_lengths), lambda a, b: a + b),
            to_span,
        )

    return bind(F.regexp_extract_all(text, pattern, 0), locate_matches)


def with_slicer(text: Column, func: Callable[[Callable], Column]) -> Column:
    """Call ``func`` with a function that slices ``text`` by start and end offset.

    Slicing UTF-8 scans from the start of the string each time, so the text is encoded once as
    fixed-width UTF-32. Out-of-range offsets are clamped to the text bounds.
    """

    def apply_with_slicer(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(0))
            slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return func(slice_text)

    return bind(F.encode(F.make_valid_utf8(text), "UTF-32"), apply_with_slicer)


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum.

    Spans must be sorted by start.
    """
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["end"]))
    return prefix_scan(ends, F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by start and may overlap.

    Every character covered by a span is removed. Spans fully covered by earlier ones are skipped.
    """

    def rewrite(spans: Column, max_ends: Column, slicer: Callable) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = slicer(max_ends[i], span["start"])
            return F.when(
                span["end"] > max_ends[i], F.concat(prefix, span["replacement"])
            )

        suffix = slicer(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def apply_replacements(spans: Column) -> Column:
        return bind(
            running_max_end(spans),
            lambda max_ends: with_slicer(
                text, lambda slicer: rewrite(spans, max_ends, slicer)
            ),
        )

    return bind(spans, apply_replacements)
