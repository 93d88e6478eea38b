"""Column expressions that find and replace text spans. Offsets are zero-based code points, end exclusive.

Spark has no built-in for the positions of all matches, and a naive fold takes quadratic time on a text
with many matches. These expressions run in near-linear time in the text length and need no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    element_at,
    floor,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# Spark finds an offset by scanning from the start of a string, so texts are indexed in chunks of this length.
CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        strides = F.filter(
            lit([2**power for power in range(31)]),
            lambda stride: stride < size(initial),
        )
        return aggregate(strides, initial, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches as (start, end, value). The pattern must not match the empty string."""

    def with_positions(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return when(
            size(matches) > 0, zip_with(matches, ends, _match_struct)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), with_positions)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace spans in the text, merging overlapping or adjacent ones. Spans must be sorted by start."""

    def rebuild_text(sorted_spans: Column, chunks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = when(i > 0, max_ends[i - 1]).otherwise(0)
            segment = concat(
                _substring_from_chunks(chunks, previous_end, span["start"]),
                lit(replacement),
            )
            return when((i == 0) | (span["start"] > previous_end), segment)

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        replaced = let(
            chunks,
            lambda parts: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, parts, ends)
            ),
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    return let(spans, apply_replacements)


def _match_struct(value: Column, end: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first_chunk = floor(start / CHUNK_CHARS).cast("int")
    last_chunk = floor(end / CHUNK_CHARS).cast("int")
    joined_chunks = array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return substr(joined_chunks, start - first_chunk * CHUNK_CHARS + 1, end - start)
