"""Parsing and formatting of numbers in European and US formats. Cell text must already be cleaned."""

from gridharvest.functions.expressions import let, quoted
from gridharvest.functions.text import full_match

# A formatted number with any combination of thousands and decimal separators.
NUMERAL = r"[-+]?[0-9][0-9 .,]*+"
# A number with at most one separator, after spaces are removed.
SIMPLE_NUMBER = r"[-+]?(?:[0-9]*+[.,])?[0-9]++"
# A machine-readable number in plain or scientific notation.
MACHINE_NUMBER = r"[-+]?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
CALENDAR_YEAR = r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"
# Placeholders that reports use for missing values, matched case-insensitively.
MISSING_VALUE_MARKERS = ("n/a", "na", "-", "–")


def is_number_like(text: str) -> str:
    """Strict numeric check to detect the end of a header: true for "1,234" and ",5", false for "1,234.5" and "12%"."""
    return full_match(f"replace({text}, ' ')", SIMPLE_NUMBER)


def looks_numeric(text: str) -> str:
    """Lenient numeric check to rule out labels: true for "1,234.5" and "12.", false for ".5" and "12 %"."""
    return full_match(text, NUMERAL)


def is_no_value(text: str) -> str:
    """Check whether the text is a missing-value marker."""
    return f"(lower({text}) IN ({quoted(*MISSING_VALUE_MARKERS)}))"


def extract_first_numeral(text: str) -> str:
    """Extract the first numeral in its original format, or an empty string if there is none."""
    return f"regexp_extract({text}, {quoted(NUMERAL)}, 0)"


def parse_numeral(numeral: str) -> str:
    """Parse a numeral as a double, or return null if it is empty or has multiple decimal separators.

    If both commas and periods occur, whichever comes last is the decimal separator. With only commas, they are decimal
    separators only if one or two digits follow the last one. With only periods, they are always decimal separators.
    """
    digits = f"replace({numeral}, ' ')"
    tail = f"substring_index({digits}, ',', -1)"
    normalized = f"""CASE
        WHEN NOT contains({digits}, ',') THEN {digits}
        WHEN NOT contains({tail}, '.') AND (contains({digits}, '.') OR length({tail}) IN (1, 2))
            THEN replace(replace({digits}, '.'), ',', '.')
        ELSE replace({digits}, ',') END"""
    # Validate before casting, because each failed cast incurs the cost of a Java exception.
    is_valid = (
        f"substring_index({normalized}, '.', 2) = {normalized} AND {numeral} != ''"
    )
    return f"IF({is_valid}, try_cast({normalized} AS double), NULL)"


def machine_number(text: str) -> str:
    """Parse text such as "1234.5" or "2.1e+19" as a finite double, or return null."""
    number = f"try_cast({text} AS double)"
    return f"IF({full_match(text, MACHINE_NUMBER)} AND abs({number}) < double('inf'), {number}, NULL)"


def format_double(number: str) -> str:
    """Format a double using the fewest digits that round-trip: "12500000.0", "1.5e+16" or "1e-05".

    A plain cast switches to scientific notation at 1e7, and before Java 19 may emit a redundant or inexact last digit.
    """
    magnitude = f"abs({number})"
    # Doubles are spaced more widely above a power of two, so the next decimal may round-trip when the nearest doesn't.
    mantissa = "CAST(substring_index(near[1], 'e', 1) AS decimal(17, 15))"
    next_decimal = f"concat({mantissa} + int(sign({number})) * 1e-15BD, 'e', substring_index(near[1], 'e', -1))"
    nearest = f"transform(array(15, 16, 17), n -> {_format_scientific(number, 'n')})"
    candidates = let(
        "near", nearest, f"array(near[0], near[1], {next_decimal}, near[2])"
    )
    positional = (
        "regexp_replace(string(CAST(shortest AS decimal(38, 21))), '(?<=[0-9])0+$', '')"
    )
    exponential = "regexp_replace(shortest, '[.]?0*e', 'e')"
    fallback = let(
        "shortest",
        f"filter({candidates}, rounded -> double(rounded) = {number})[0]",
        f"IF({magnitude} >= 1e-4 AND {magnitude} < 1e16, {positional}, {exponential})",
    )
    return f"""CASE
        WHEN {number} IS NULL OR {number} = 0 OR {magnitude} >= 1e-3 AND {magnitude} < 1e7 THEN string({number})
        WHEN {magnitude} = double('inf') THEN IF({number} > 0, 'inf', '-inf')
        ELSE {fallback} END"""


def _format_scientific(number: str, n_digits: str) -> str:
    """Format to `n_digits` significant digits. The largest 64-bit integers are special-cased: Java rounds them twice."""
    abs_integer = f"CAST(bigint(abs({number})) AS decimal(19))"
    exact_format = let(
        "digits",
        f"string(bround({abs_integer} / CAST(power(10, length({abs_integer}) - {n_digits}) AS decimal(5))))",
        f"""format_string('%s%s.%se+%d', IF({number} < 0, '-', ''), left(digits, 1), substr(digits, 2),
            length({abs_integer}) - {n_digits} + length(digits) - 1)""",
    )
    java_format = f"format_string(concat('%.', {n_digits} - 1, 'e'), {number})"
    return f"IF(abs({number}) >= 1e17 AND abs({number}) < power(2, 63), {exact_format}, {java_format})"


def four_digit_year(text: str) -> str:
    """Parse the text as a year if it is exactly four digits, otherwise return null."""
    return f"IF({full_match(text, '[0-9]{4}')}, try_cast({text} AS int), NULL)"


def first_calendar_year(text: str) -> str:
    """Extract the first year between 1900 and 2099 from the text, or null if there is none."""
    return f"int(regexp_substr({text}, {quoted(CALENDAR_YEAR)}))"


def percent_change(old: str, new: str) -> str:
    """Compute the percent change relative to `abs(old)`, so an increase is always positive. Null if `old` is 0."""
    return f"try_divide(100 * ({new} - {old}), abs({old}))"
