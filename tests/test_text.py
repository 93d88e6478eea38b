"""Exhaustively compare the name-cleaning and code-parsing fast paths with plain Python on short strings."""

import re
from itertools import product

from route_adherence.functions.text import WHITE_SPACE, clean_name, has_text, fast_strip
from route_adherence.functions.visits import UNKNOWN_CUSTOMER, customer_code
from tests.support import bag, make_df


def all_texts(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_name_trimming_matches_python_strip(spark):
    # In UTF-8, 'à' and 'Å' each end in the same byte as a whitespace character.
    texts = all_texts(WHITE_SPACE + "\x00\x1f!a~\x7fàÅ😀", 2) + all_texts("  ~aà", 4)
    names_df = make_df(spark, zip([*texts, None]), "name string")
    result_df = names_df.select(
        "name", fast_strip("name"), has_text("name"), clean_name("name")
    )
    expected = [
        (text, stripped := text.strip(WHITE_SPACE), stripped != "", stripped or None)
        for text in texts
    ]
    assert bag(result_df) == bag([*expected, [None] * 4])


def test_customer_code_allows_only_space_padding(spark):
    def parse_code(label):
        match = re.fullmatch(r" *(\+?[0-9]+) *", label.split("-")[0])
        return int(match[1]) if match and int(match[1]) < 2**31 else UNKNOWN_CUSTOMER

    labels = [
        *all_texts(" \t\n+-.07e٧", 4),
        " 2147483647 - x",
        " 2147483648 - x",
        "0" * 30 + "5",
    ]
    result_df = make_df(spark, zip(labels), "store_label string").select(
        "store_label", customer_code()
    )
    assert bag(result_df) == bag([(label, parse_code(label)) for label in labels])
