"""Token counts per section or field, attributed using token offsets.

Encoding each section separately miscounts, because tokens can span section boundaries. Instead, each document is
encoded once and the character spans of its tokens are interval-joined to its sections. Both are sorted by
offset, so the join is a pair of binary searches within the task and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    length,
    lit,
    struct,
    transform,
)

from route_adherence.llm.batches import (
    limit_batch_size,
    parent_indices,
    lengths_to_splits,
    to_lists,
)
from route_adherence.llm.spans import find_matches
from route_adherence.llm.tokenizer import Codec, broadcast_definition

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)


class CrossingPolicy(Enum):
    """How to attribute a token that overlaps several sections. Under every policy its shares sum to one."""

    FIRST = "first"
    LAST = "last"
    # The section with most of the token's characters; the earlier one on a tie.
    MAJORITY = "majority"
    # Split in proportion to character overlap, ignoring characters outside all sections.
    PROPORTIONAL = "proportional"


def line_sections(text: Column) -> Column:
    """Return a section named ``line`` for each line of the text, including its line break."""
    lines = find_matches(text, r"[^\n]*\n|[^\n]+")
    return transform(
        lines, lambda line: _section_struct("line", line["start"], line["end"])
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate a record's fields and return the text and a section per field. Nulls are treated as empty."""
    values = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        sections.append(_section_struct(name, start, start + length(value)))
        start = start + length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sections: Column,
    *,
    crossing: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Count the tokens in each row's text and attribute them to its sections.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Null text is treated as empty; duplicate rows and null ids are kept.
        tokenizer_file: Path to a tokenizer JSON file on the driver.
        sections: An array of (name, start, end) in code points, end exclusive. Sections are sorted and clipped to
            the text, and overlaps are assigned to the earlier section. Null sections and those with a null
            bound are ignored.
        crossing: The policy for tokens that overlap several sections.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens in several sections), ``n_outside`` (tokens in no
        section) and ``sections``, each with its ``tokens``. Section counts sum to ``n_tokens - n_outside``.
    """
    valid_sections = F.filter(
        sections.cast(_SECTIONS_TYPE),
        lambda s: s["start"].isNotNull() & s["end"].isNotNull(),
    )
    text = coalesce(col("text").cast("string"), lit(""))
    df = docs.select(
        col("doc_id").cast("long"), text.alias("text"), valid_sections.alias("sections")
    )
    return df.mapInArrow(
        partial(
            _count_batch_tokens,
            broadcast_definition(docs.sparkSession, tokenizer_file),
            crossing,
        ),
        _COUNTS_SCHEMA,
    )


def totals_by_name(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_tokens`` output into total ``sections`` and ``tokens`` per section ``name``."""
    sections = counts.select(inline("sections"))
    return sections.groupBy("name").agg(
        count("*").alias("sections"), F.sum("tokens").alias("tokens")
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_batch_tokens(
    definition: Broadcast, crossing: CrossingPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec.of(definition, spans=True)
    for batch in limit_batch_size(batches):
        # Use offsets into the concatenated texts so that one interval join covers the whole batch.
        text_splits = lengths_to_splits(pc.utf8_length(batch["text"]).to_numpy())
        _, token_splits, spans = codec.encode(batch["text"])
        token_spans = spans.T + np.repeat(text_splits[:-1], np.diff(token_splits))
        section_splits = lengths_to_splits(
            pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
        )
        doc_indices = parent_indices(section_splits)
        names, section_spans = _to_disjoint_sections(
            batch["sections"].flatten(), doc_indices, text_splits
        )
        overlap_counts, token_counts = _assign_tokens_to_sections(
            token_spans, section_spans, crossing
        )
        starts, ends = section_spans - text_splits[doc_indices]
        sections = pa.StructArray.from_arrays(
            [names, starts, ends, token_counts], ["name", "start", "end", "tokens"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(token_splits),
                "n_crossing": np.diff(
                    lengths_to_splits(overlap_counts > 1)[token_splits]
                ),
                "n_outside": np.diff(
                    lengths_to_splits(overlap_counts == 0)[token_splits]
                ),
                "sections": to_lists(sections, section_splits),
            }
        )


def _to_disjoint_sections(
    sections: pa.StructArray, doc_indices: np.ndarray, text_splits: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return section names and batch-relative start and end offsets, sorted and with overlaps removed."""
    lengths = np.diff(text_splits)[doc_indices]
    doc_offsets = text_splits[doc_indices]
    starts = np.clip(sections.field("start").to_numpy(), 0, lengths)
    ends = np.clip(sections.field("end").to_numpy(), starts, lengths)
    order = np.lexsort((ends, starts, doc_indices))
    ends = np.maximum.accumulate(ends[order] + doc_offsets)
    starts = np.maximum(starts[order] + doc_offsets, np.concatenate([[0], ends])[:-1])
    return sections.field("name").take(order), np.stack([starts, ends])


def _assign_tokens_to_sections(
    token_spans: np.ndarray, section_spans: np.ndarray, crossing: CrossingPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of sections each token overlaps and the token count attributed to each section."""
    nonempty = np.flatnonzero(section_spans[0] < section_spans[1])
    starts, ends = section_spans[:, nonempty]
    first_section = np.searchsorted(ends, token_spans[0], side="right")
    overlap_counts = np.maximum(
        np.searchsorted(starts, token_spans[1], side="left") - first_section, 0
    )

    # One entry for each pair of a crossing token and a section that it overlaps.
    crossing_tokens = np.flatnonzero(overlap_counts > 1)
    splits = lengths_to_splits(overlap_counts[crossing_tokens])
    parents = parent_indices(splits)
    section = (
        first_section[crossing_tokens][parents]
        + np.arange(splits[-1])
        - splits[parents]
    )
    token = crossing_tokens[parents]
    overlap = np.minimum(token_spans[1, token], ends[section]) - np.maximum(
        token_spans[0, token], starts[section]
    )
    if crossing is CrossingPolicy.PROPORTIONAL:
        share = overlap / np.bincount(parents, overlap)[parents]
    else:
        sort_key = {
            CrossingPolicy.FIRST: section,
            CrossingPolicy.LAST: -section,
            CrossingPolicy.MAJORITY: -overlap,
        }[crossing]
        share = np.zeros(len(section))
        share[np.lexsort((sort_key, parents))[splits[:-1]]] = 1

    totals = np.zeros(section_spans.shape[1])
    totals[nonempty] = np.bincount(
        first_section[overlap_counts == 1], minlength=len(nonempty)
    ) + np.bincount(section, share, len(nonempty))
    return overlap_counts, totals
