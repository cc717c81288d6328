"""Tests for the SQL expression helpers, using hand-computed examples."""

import random
import struct

import pytest

from gridharvest.functions import labels, numbers, pages, text
from gridharvest.operators.cells import with_parsed_value
from gridharvest.operators.page_ranges import explode_pages
from tests.support import create_df, to_sorted_tuples

CASES_BY_FUNCTION = {
    text.clean_text: {
        None: "",
        " plain ": "plain",
        "two  spaces": "two spaces",
        "Water (t)": "Water",
        "10 m³": "10 m",
        "CO₂e (iv) ²": "CO₂e",
        "(A)x(VI)": "x",
        "(a(b))": "",
        "(a(b(c)))": "(a)",
        "(a²)": "",
        "(ä) (ab)": "(ä) (ab)",
        "\N{MINUS SIGN}5 – 6": "-5 – 6",
        "a\N{EM SPACE}b\x1cc\x85d\r\n": "a b c d",
        "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
    },
    text.trim_space: {"\t a  b\N{NO-BREAK SPACE}\n": "a  b", " \n": "", None: None},
    text.is_blank: {None: True, "": True, "\x1f\n": True, " x": False},
    numbers.is_number_like: {
        **dict.fromkeys(["1,234", ".5", "1 234", "2024", "-3,5", ",5"], True),
        **dict.fromkeys(["1,234.5", "1,234,567", "12.", "12%", "5,", ""], False),
    },
    numbers.looks_numeric: {
        "1,234.5": True,
        "12.": True,
        "+1 2": True,
        ".5": False,
        "12 %": False,
        "": False,
    },
    numbers.is_no_value: {"N/A": True, "na": True, "-": True, "–": True, "none": False},
    numbers.machine_number: {
        "2.1e+19": 2.1e19,
        "-3": -3.0,
        "1.": None,
        "NaN": None,
        "1e999": None,
        " 1": None,
        "1d": None,
    },
    numbers.four_digit_year: {
        "2024": 2024,
        "0001": 1,
        "FY24": None,
        "2024 ": None,
        "2024\n": None,
        None: None,
    },
    numbers.first_calendar_year: {
        "FY 2023 vs 2022": 2023,
        "12023 1999": 1999,
        "2100": None,
        "": None,
    },
    labels.label_base: {
        "Energy (total) (MWh)": "Energy (total)",
        "Energy(MWh)": "Energy",
        "(t CO2)": "(t CO2)",
        "x (a b": "x (a b",
        "x (a (b))": "x (a (b))",
        "x ()": "x ()",
        "\N{GRINNING FACE}(kg)": "\N{GRINNING FACE}",
    },
    labels.label_unit: {
        "Energy (total) ( MWh )": "MWh",
        "(t CO2)": None,
        "x (a (b))": None,
        "x ( )": "",
        "x": None,
    },
    labels.accounting_method: {
        "Based on MARKET, location": "market-based",
        "Locationbased": "location-based",
        "market": None,
    },
    pages.page_blocks: {" 4,5 ;;7-9\t;?": ["4,5", "7-9", "?"], " ? ": [], None: []},
    pages.block_name: {"4-6, 9": "4_6_9", "–": "pages", "_p. 3_": "p_3"},
    pages.has_ignored_chunk: {
        "1;?;;2-3": False,
        "1;iv": True,
        "4 - 6": True,
        None: False,
    },
    pages.page_references: {
        "See p. 012, page 7, pages 9, corp. 2023, Page\n44, page 12345": [
            12,
            7,
            2023,
            44,
            1234,
        ],
        None: [],
    },
    pages.page_number: {"007": 7, "1234567890": None, "4-6": None},
}

CELL_PARSING_CASES = {
    "12,5 %": (12.5, "%", None),
    "1.234,5 t": (1234.5, "t", None),
    "1,234.5": (1234.5, None, None),
    "1,234": (1234.0, None, None),
    "1.234": (1.234, None, None),
    "1,234,567": (1234567.0, None, None),
    "1.234.567": (None, None, None),
    "1,234,56": (None, None, None),
    "12,": (12.0, None, None),
    "1.": (1.0, None, None),
    "6.0,": (60.0, None, None),
    "n/a": (None, None, "n/a"),
    "–": (None, None, "–"),
    "": (None, None, None),
    "CO2 emissions": (2.0, "COemissions", None),
    "10-20": (10.0, "-20", None),
    "\N{MINUS SIGN}5 %": (-5.0, "%", None),
    "5 of 5 sites": (5.0, "of sites", None),
    "1 t of 11 t": (1.0, "t of 1t", None),
    "89 market-based": (89.0, None, "market-based"),
    "Location-based 89": (89.0, "Location-based", None),
    "2023 2024": (20232024.0, None, None),
    "+3.2 pp": (3.2, "pp", None),
    "4; 5": (4.0, "5", None),
    "99,5 (t)": (99.5, None, None),
    " 3\N{NO-BREAK SPACE}400\N{NARROW NO-BREAK SPACE}t": (3400.0, "t", None),
}

PAGE_LIST_CASES = {
    "195-197": [195, 196, 197],
    "152;156-158": [152, 156, 157, 158],
    "9-7": [7, 8, 9],
    "4,2;2": [2, 4],
    "1-6;2-3,5-8": [1, 2, 3, 4, 5, 6, 7, 8],
    "a;1-2-3; 5 ;4 - 6;7–8;²": [5],
    "007": [7],
    "?": [],
    "1-9000": list(range(1, 9001)),
    "9223372036854775807;9223372036854775808": [2**63 - 1],
}


@pytest.mark.parametrize(
    "function", CASES_BY_FUNCTION, ids=lambda function: function.__name__
)
def test_function_returns_expected_values(spark, function):
    input_df = create_df(
        spark, "given string", [(example,) for example in CASES_BY_FUNCTION[function]]
    )
    assert (
        dict(to_sorted_tuples(input_df, "given", function("given")))
        == CASES_BY_FUNCTION[function]
    )


def test_cells_parse_into_number_unit_and_note(spark):
    cells_df = create_df(spark, "raw string", [(raw,) for raw in CELL_PARSING_CASES])
    parsed_df = with_parsed_value(
        cells_df.selectExpr("raw", f"{text.clean_text('raw')} AS text")
    )
    assert (
        dict(to_sorted_tuples(parsed_df, "raw", "struct(value_num, value_unit, note)"))
        == CELL_PARSING_CASES
    )


def test_page_lists_expand_to_distinct_pages(spark):
    exploded_df = explode_pages(
        create_df(spark, "pages string", [(spec,) for spec in PAGE_LIST_CASES])
    )
    assert sorted(to_sorted_tuples(exploded_df)) == sorted(
        (spec, page)
        for spec, expected_pages in PAGE_LIST_CASES.items()
        for page in expected_pages
    )


def test_format_double_matches_python_repr(spark):
    rng = random.Random(1)
    values = [
        0.0,
        1e-4,
        9.99e-5,
        1e-5,
        0.001,
        1e7,
        12500000.0,
        9999999999999998.0,
        1e16,
        1.5e16,
        2e23,
        1e23,
        2.0**-44,
    ]
    values += [
        float("inf"),
        float("-inf"),
        1e100,
        -1e-100,
        2.0**89,
        -(2.0**89),
        2.0**-44,
        2.0**-77,
        2.0**122,
    ]
    values += [
        float(f"{rng.randrange(10 ** rng.randint(1, 24))}e{-rng.randint(0, 8)}")
        for _ in range(20_000)
    ]
    values += [
        struct.unpack("d", struct.pack("Q", rng.randrange(1 << 56, 1 << 62)))[0]
        for _ in range(5_000)
    ]
    results = to_sorted_tuples(
        create_df(spark, "x double", [(value,) for value in values]),
        "x",
        numbers.format_double("x"),
    )
    assert [
        (value, formatted) for value, formatted in results if formatted != repr(value)
    ] == []
