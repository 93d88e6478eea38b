"""Expressions that parse the free-text columns of a visit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    instr,
    isnotnull,
    isnull,
    lit,
    substr,
    substring_index,
    trim,
    when,
)

from route_adherence.functions.text import null_if_empty
from route_adherence.settings import DEFAULT_RULES, Rules

# Sentinel for labels with no parsable customer code. It matches in joins like any other code.
UNKNOWN_CUSTOMER = 99999

# Manual check-in types, without and with a GPS position.
MANUAL_CHECKIN = "Manual"
LOCATED_CHECKIN = "Manual e GPS"

# Latin letters and accents. The collation alone would also accept invisible characters and full-width forms.
_LATIN_WORD_PATTERN = r"\A *[A-Za-z\u00C0-\u024F\u1E00-\u1EFF\u0300-\u036F]+ *\z"


def _flag_matches(expected: str) -> Column:
    flag = col("off_route")
    # Most rows match exactly and short-circuit the slower collated comparison.
    return (flag == expected) | (
        (collate(trim(flag), "UNICODE_CI_AI") == expected)
        & flag.rlike(_LATIN_WORD_PATTERN)
    )


def on_route() -> Column:
    """Return true if ``off_route`` is null or the Portuguese "no", ignoring case, accents and surrounding spaces."""
    return isnull("off_route") | _flag_matches("Não")


def off_route() -> Column:
    """Return true if ``off_route`` is the Portuguese "yes". A flag such as '' or 'N' is neither on nor off route."""
    return isnotnull("off_route") & _flag_matches("Sim")


def is_done(rules: Rules = DEFAULT_RULES) -> Column:
    """Return true if the visit has a valid check-in. Never returns null."""
    return isnotnull("checkin_type") & col("checkin_type").isin(*rules.valid_checkins)


def customer_code(label: Column | str = "store_label") -> Column:
    """Parse the 32-bit integer before a label's first hyphen, falling back to ``UNKNOWN_CUSTOMER``."""
    prefix = substring_index(label, "-", 1)
    # The cast ignores surrounding spaces, but without the regex it would also ignore tabs and line breaks.
    code = when(prefix.rlike(r"\A *\+?[0-9]+ *\z"), prefix.try_cast("int"))
    return coalesce(code, lit(UNKNOWN_CUSTOMER)).cast("long")


def store_name(label: Column | str = "store_label") -> Column:
    """Extract the trimmed text after a label's first hyphen, or null if there is none."""
    hyphen_pos = instr(label, "-")
    return when(hyphen_pos > 0, null_if_empty(trim(substr(label, hyphen_pos + 1))))
