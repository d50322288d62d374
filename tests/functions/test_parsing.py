"""Tests for string parsing and normalization functions. The dirty inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from smeltery.functions.dates import day_first_date, iso_date
from smeltery.functions.numbers import (
    amount,
    decimal_comma_number,
    measure_without_unit,
    percent_as_fraction,
    whole_number,
)
from smeltery.functions.text import (
    alphanumeric_code,
    ascii_folded,
    digits,
    folded,
    shape,
)

VALID_INPUTS = {
    whole_number: {
        "2": 2,
        " 2 ": 2,
        "\t-7\r\n": -7,
        "+5": 5,
        "007": 7,
        "-2147483648": -(2**31),
    },
    amount: {
        "$1,049.50": Decimal("1049.5"),
        "(8.99)": Decimal("8.99"),
        "1e5": 15,
        ".5": Decimal("0.5"),
        "5.": 5,
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "99999999.99994": Decimal("99999999.9999"),
        "0" * 50 + "1.5": Decimal("1.5"),
        "0." + "3" * 50: Decimal("0.3333"),
    },
    percent_as_fraction: {
        "10%": Decimal("0.1"),
        "0.10": Decimal("0.001"),
        "12.34565 %": Decimal("0.123457"),
    },
    measure_without_unit: {"305g": 305.0, "1.5 kg": 1.5, "-20g": 20.0},
    decimal_comma_number: {
        "22,2": 22.2,
        " 18.5 ": 18.5,
        "-3": -3.0,
        "1,5e2": 150.0,
        ",5": 0.5,
    },
    iso_date: {
        "2025-08-01": date(2025, 8, 1),
        " 2024-02-29 ": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    },
    day_first_date: {"01-08-2025": date(2025, 8, 1), " 29-02-2024 ": date(2024, 2, 29)},
    folded: {" Web ": "web", "\tÉ": "\té", "": ""},
    ascii_folded: {" ÉMILE ": "Émile"},
    alphanumeric_code: {"VOLT@": "volt", "  AC-ME ": "acme", "É*": ""},
    digits: {"+1 (555) 010-0": "15550100", "٣": ""},
    shape: {"$1,049.50": "$9,9.9", " Two ": " a ", "12ab3É": "9a9É"},
}

INVALID_INPUTS = {
    whole_number: [
        "Two",
        "2.0",
        "1e5",
        "",
        " ",
        "-",
        "1 2",
        "2147483648",
        "٣",
        "\x002",
    ],
    amount: ["5-3", "", "n/a", "-", ".", "1.2.3", "--1", "99999999.99995", "1" * 40],
    percent_as_fraction: ["%", "10-12%"],
    measure_without_unit: ["n/a", "", ".", "1.2.3"],
    decimal_comma_number: ["18 cm", "1,2,3", "NaN", "Infinity", "5d", "0x1p3", ""],
    iso_date: [
        "2025-02-29",
        "2025-8-1",
        "2025-08",
        "2025-08-01T10:00",
        "2025-08-01\n",
        "01-08-2025",
        "0000-01-01",
    ],
    day_first_date: ["31-02-2025", "1-8-2025", "2025-08-01", "01-08-25", ""],
}


def apply_parser(frame, function, texts) -> dict:
    return dict(
        frame([(text,) for text in texts], "text string")
        .select("text", function("text"))
        .collect()
    )


@pytest.mark.parametrize("function", VALID_INPUTS)
def test_valid_input_returns_expected_value(frame, function):
    assert (
        apply_parser(frame, function, VALID_INPUTS[function]) == VALID_INPUTS[function]
    )


@pytest.mark.parametrize("function", VALID_INPUTS)
def test_null_or_invalid_input_returns_null(frame, function):
    texts = [None, *INVALID_INPUTS.get(function, [])]
    assert apply_parser(frame, function, texts) == dict.fromkeys(texts)
