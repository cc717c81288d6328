"""Extraction of units and accounting scopes from cleaned row and column labels."""

from gridharvest.functions.expressions import quoted

# The two accounting methods for purchased energy.
MARKET_BASED = "market-based"
LOCATION_BASED = "location-based"

_TRAILING_UNIT = quoted(r"\((?<=.\()([^()]++)\)\z")


def label_base(label: str) -> str:
    """Strip a trailing parenthesized unit from a label: "Fuel (net) (GJ)" becomes "Fuel (net)"."""
    return f"IF(endswith({label}, ')'), rtrim(regexp_replace({label}, {_TRAILING_UNIT}, '')), {label})"


def label_unit(label: str) -> str:
    """Extract a label's trailing parenthesized unit, or null if there is none or nothing precedes it."""
    return f"IF(endswith({label}, ')'), trim(get(regexp_extract_all({label}, {_TRAILING_UNIT}, 1), 0)), NULL)"


def accounting_method(text: str) -> str:
    """Return `MARKET_BASED` or `LOCATION_BASED` if the text contains both words of that term, otherwise null."""
    return f"""CASE
        WHEN {text} NOT RLIKE '(?i)based' THEN NULL
        WHEN {text} RLIKE '(?i)market' THEN {quoted(MARKET_BASED)}
        WHEN {text} RLIKE '(?i)location' THEN {quoted(LOCATION_BASED)} END"""
