"""Normalisation and validation of phone numbers in international format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, translate, when

from route_adherence.functions.text import strip
from route_adherence.settings import DEFAULT_RULES, Rules

# A national number: a two-digit area code and eight (landline) or nine (mobile) digits.
NATIONAL_NUMBER_PATTERN = "[0-9]{10,11}"


def normalize_phone(raw_phone: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalise a user-entered number to '+' and digits, or '' if it has no digits. Never returns null.

    A number entered with '+' is trusted, and only spaces, hyphens and parentheses are removed. A
    national number is prefixed with the country code, unless it already starts with those digits.
    """
    cleaned = translate(strip(coalesce(raw_phone, lit(""))), " -()", "")
    digits = regexp_replace(cleaned, "[^0-9]", "")
    is_national = digits.rlike(
        rf"\A(?!{rules.country_code}){NATIONAL_NUMBER_PATTERN}\z"
    )
    prefix = (
        when(digits == "", "")
        .when(is_national, f"+{rules.country_code}")
        .otherwise("+")
    )
    return when(cleaned.startswith("+"), cleaned).otherwise(concat(prefix, digits))


def is_dialable(phone: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return true if a normalised number consists of the country code and a complete national number."""
    return phone.rlike(rf"\A\+{rules.country_code}{NATIONAL_NUMBER_PATTERN}\z")
