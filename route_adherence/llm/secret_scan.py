"""Detect credentials in text using known patterns and sliding-window Shannon entropy.

A candidate is a long run of one character class. A sliding window tracks per-character counts: each step adds
one character and removes one, and the entropy is updated from the two counts that changed. A candidate is
reported if any window reaches its class's threshold, unless it matches the allow-list.
Windowing detects keys embedded in long strings whose overall entropy is low.

All logic is expressed as row-level Spark SQL expressions, so a scan needs neither Python workers nor a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from route_adherence.llm.spans import let, find_matches, replace_spans

# Finding kinds, in the order used to sort findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "entropy")

# Known patterns: a value assigned to a credential keyword, a cloud access key, and a long lowercase hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"

# Process runs in chunks of this many windows, to bound memory and short-circuit on the first hit.
WINDOWS_PER_CHUNK = 128

_WORD_PATTERN = "(?:[A-Z]?[a-z]++[0-9]{0,4}+|[A-Z]++|[0-9]++)"

# Known false positives. A candidate is suppressed if it fully matches one of these patterns.
ALLOW_LIST = (
    # Words, numbers, paths and slugs.
    f"[/_+-]*+{_WORD_PATTERN}(?:[/_+-]++{_WORD_PATTERN})*+[/_+-]*+",
    # Identifiers in camel case.
    "[a-z]*+(?:[A-Z][a-z]{2,}+)++",
    # UUIDs.
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    # Placeholders and sequential characters.
    "(?i).*(?:example|placeholder|abcdefgh|01234567).*",
)


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: flag runs of ``alphabet`` where ``window`` consecutive characters reach ``min_bits`` each."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def run(self) -> str:
        """Regex matching runs of the alphabet that are at least one window long."""
        char_ranges = "".join(
            f"\\x{{{ord(low):x}}}-\\x{{{ord(high):x}}}"
            for low, high in _to_char_ranges(self.alphabet)
        )
        return f"[{char_ranges}]{{{self.window},}}"


# Hex, uppercase base32/base36, and base64. Thresholds are 2-3 standard deviations below a random window's entropy.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.45),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.7),
)


def find_secrets(
    text: Column,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all findings in the text as (kind, start, end), sorted by start and then kind. Null text has none.

    Findings of different kinds may overlap. The allow-list suppresses only those of kind ``entropy``.
    """

    def has_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def resolve_kind_name(finding: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[finding["kind"]]
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    assignment_findings = _to_findings(
        "assign", F.filter(find_matches(text, ASSIGNMENT_PATTERN), has_min_length)
    )
    run_findings = concat(
        _to_findings("access", find_matches(text, ACCESS_KEY_PATTERN)),
        _to_findings("hex", find_matches(text, HEX_STRING_PATTERN)),
        *[
            _to_findings(
                "entropy", _find_high_entropy_runs(text, char_class, allow_list)
            )
            for char_class in classes
        ],
    )
    # Few texts have a long run of any class, so a single prefilter lets most of them skip the per-class searches.
    combined_alphabet = "".join(
        [
            string.ascii_letters,
            string.digits,
            *[char_class.alphabet for char_class in classes],
        ]
    )
    prefilter = CharacterClass(
        combined_alphabet, min([20, *[char_class.window for char_class in classes]]), 0
    ).run
    findings = sort_array(
        concat(
            assignment_findings,
            when(text.rlike(prefilter), run_findings).otherwise(array()),
        )
    )
    return transform(let(findings, _deduplicate_sorted), resolve_kind_name)


def scan(docs: DataFrame, **rules: Sequence) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, including duplicates and null ids; see ``find_secrets``."""
    return docs.select("doc_id", find_secrets(col("text"), **rules).alias("secrets"))


def redact(text: Column, marker: str = "[SECRET]", **rules: Sequence) -> Column:
    """Replace each merged span of findings with ``marker``. Nulls and texts without findings are unchanged."""
    return replace_spans(text, find_secrets(text, **rules), marker)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a run that is at least one window long.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c * log2(c)) / w. The accumulator
    holds the counts, that sum, and the minimum sum over all full windows.
    """
    window_size = char_class.window

    def entropy_term(count: Column) -> Column:
        return when(count > 1, count * log2(count)).otherwise(0.0)

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        increase = entropy_term(counts[incoming] + 1) - entropy_term(counts[incoming])
        decrease = when(
            outgoing >= 0,
            entropy_term(counts[outgoing]) - entropy_term(counts[outgoing] - 1),
        ).otherwise(0.0)
        total = state["total"] + when(incoming == outgoing, 0.0).otherwise(
            increase - decrease
        )
        new_counts = transform(
            counts,
            lambda count, i: count
            + (i == incoming).cast("int")
            - (i == outgoing).cast("int"),
        )
        return _window_state(
            new_counts, total, when(step["full"], least(state["least"], total))
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, i: Column) -> Column:
            outgoing = when(i >= window_size, codes[i - window_size]).otherwise(-1)
            return struct(
                code.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window_size - 1).alias("full"),
            )

        return transform(codes, build_step)

    codes = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    initial_state = _window_state(
        array_repeat(lit(0), len(char_class.alphabet)),
        lit(0.0),
        lit(None).cast("double"),
    )
    return (
        log2(lit(window_size))
        - aggregate(let(codes, build_steps), initial_state, slide_window)["least"]
        / window_size
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("least")
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
    # Chunks overlap by window - 1 characters, so every window is fully contained in one chunk.
    chunk_pattern = f"(?s)(?=(.{{{char_class.window},{WINDOWS_PER_CHUNK + char_class.window - 1}}})).{{1,{WINDOWS_PER_CHUNK}}}"

    def is_secret(run: Column) -> Column:
        chunks = regexp_extract_all(run["value"], lit(chunk_pattern), 1)
        has_high_entropy = exists(
            chunks, lambda chunk: peak_entropy(chunk, char_class) >= char_class.min_bits
        )
        return ~run["value"].rlike(f"^(?:{allow_pattern})$") & has_high_entropy

    return F.filter(find_matches(text, char_class.run), is_secret)


def _to_findings(kind: str, matches: Column) -> Column:
    kind_index = lit(SECRET_KINDS.index(kind)).alias("kind")
    return transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"), kind_index, match["end"].alias("end")
        ),
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda finding, i: ~finding.eqNullSafe(get(ordered, i - 1))
    )


def _to_char_ranges(alphabet: str) -> list[tuple[str, str]]:
    """Collapse the alphabet into inclusive ranges of consecutive characters."""
    chars = set(alphabet)
    starts = sorted(char for char in chars if chr(ord(char) - 1) not in chars)
    ends = sorted(char for char in chars if chr(ord(char) + 1) not in chars)
    return list(zip(starts, ends))
