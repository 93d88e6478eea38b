"""Unit tests for the column expressions. All phone numbers are synthetic."""

from decimal import Decimal

import pytest
import regex
from pyspark.sql.functions import col, struct

from route_adherence import Rules
from route_adherence.functions import measures, phones, text, visits
from tests.support import configured, make_df


def evaluate(spark, column_ddl, values, expression):
    df = make_df(spark, [(value,) for value in values], column_ddl)
    return dict(df.select("*", expression).collect())


def test_white_space_matches_unicode_property():
    assert set(text.WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x4000))))
    )


def test_clean_name_trims_only_leading_and_trailing_whitespace(spark):
    expected = {
        " \t Ana  Sá　\n": "Ana  Sá",
        "​Ana": "​Ana",
        " \t": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "name string", expected, text.clean_name("name")) == expected


def test_route_flag_parsing(spark):
    on_route = (True, False)
    off_route = (False, True)
    neither = (False, False)
    expected = {
        None: on_route,
        "Não": on_route,
        " NÃO ": on_route,
        "Não": on_route,
        "nao": on_route,
        "Sim": off_route,
        "SÍM ": off_route,
    }
    expected |= {"": neither, "N": neither, "\tnão": neither, "n ao": neither}
    expected |= dict.fromkeys(
        ["na\u200bo", "na\u00ado", "nao\x01", "ｎａｏ", "s\u200bim"], neither
    )
    assert (
        evaluate(
            spark,
            "off_route string",
            expected,
            struct(visits.on_route(), visits.off_route()),
        )
        == expected
    )


def test_is_done_requires_exact_checkin_type(spark):
    expected = {
        "Manual": True,
        "Manual e GPS": True,
        "manual": False,
        "Manual ": False,
        "GPS": False,
        None: False,
    }
    assert (
        evaluate(spark, "checkin_type string", expected, visits.is_done()) == expected
    )


def test_customer_code_parsing(spark):
    expected = {
        "101 - Loja": 101,
        " 007-A-B": 7,
        "102": 102,
        "+7-x": 7,
        "2147483647": 2147483647,
        "0" * 30 + "5": 5,
    }
    invalid_labels = [
        "-5",
        "ABC-1",
        "",
        None,
        "1.5-x",
        "1e3-x",
        "2147483648-x",
        "\t7-x",
        "7\n",
        "1 2-x",
        "7 – x",
        "٣",
        "+",
    ]
    expected |= dict.fromkeys(invalid_labels, 99999)
    assert (
        evaluate(spark, "store_label string", expected, visits.customer_code())
        == expected
    )


def test_phone_normalization(spark):
    expected = {
        "(00) 90000-0001": "+5500900000001",
        "00 3000-0002": "+550030000002",
        "\t+55 00 90000-0003": "+5500900000003",
        "5500900000004": "+5500900000004",
        "(55) 00000-0005": "+55000000005",
        "+0.000.1": "+0.000.1",
        "(+1) 2": "+12",
        "00.90000.0006": "+5500900000006",
        "123": "+123",
        "n/a": "",
        None: "",
    }
    assert (
        evaluate(spark, "raw string", expected, phones.normalize_phone("raw"))
        == expected
    )


def test_pct_divides_before_scaling(spark):
    counts_df = make_df(
        spark, [(23, 160), (2, 1), (1, 0), (0, 5)], "done long, planned long"
    )
    assert [row[0] for row in counts_df.select(measures.pct()).collect()] == [
        Decimal("14.37"),
        200,
        None,
        0,
    ]


def test_format_pct_matches_python_formatting(spark):
    values = [Decimal(hundredths) / 100 for hundredths in range(10_001)]
    actual = evaluate(spark, "p decimal(10,2)", values, measures.format_pct(col("p")))
    assert actual == {value: f"{float(value):.1f}%" for value in values}


def test_band_is_assigned_before_rounding(spark):
    labels = {
        "0": "0.0% ❌",
        "69.96": "70.0% ❌",
        "70": "70.0% 🟡",
        "89.99": "90.0% 🟡",
    }
    labels |= {"90": "90.0% ✅", "1200": "1200.0% ✅"}
    expected = {Decimal(value): label for value, label in labels.items()} | {None: "—"}
    assert (
        evaluate(
            spark, "p decimal(10,2)", expected, measures.format_pct_with_band(col("p"))
        )
        == expected
    )


def test_rules_are_loaded_from_session_conf(spark):
    properties = {"validCheckins": "GPS, Foto", "lowBand": "50", "countryCode": "351"}
    with configured(
        spark,
        {f"spark.route_adherence.{name}": value for name, value in properties.items()},
    ):
        rules = Rules.from_session(spark)
    assert rules == Rules(
        valid_checkins=("GPS", "Foto"), low_band=50, country_code="351"
    )
    assert evaluate(
        spark, "raw string", ["0030000002"], phones.normalize_phone("raw", rules)
    ) == {"0030000002": "+3510030000002"}


@pytest.mark.parametrize("fields", [{"low_band": 95}, {"country_code": "+55"}])
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        Rules(**fields)
