"""Cleaning and splitting of report text."""

from gridharvest.functions.expressions import quoted

# Unicode White_Space characters, including no-break spaces, plus the separators U+001C to U+001F.
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Line terminators in page text.
LINE_BREAK = r"[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]"
# Footnote markers: superscript digits, daggers, and a single letter or Roman numeral in parentheses.
SYMBOL_MARK = "[¹²³⁴⁵⁶⁷⁸⁹⁰†‡]"
BRACKET_MARK = r"\((?:[A-Za-z]|[ivxIVX]+)\)"
FOOTNOTE_MARK = f"{SYMBOL_MARK}|{BRACKET_MARK}"
MINUS_SIGN = "\N{MINUS SIGN}"

# Text that needs at most space normalization: printable ASCII and letters, with no parenthesized footnote marker.
_SAFE_CHARS = r"[ -')-~\xc0-\x{167f}]*+"
_PLAIN_TEXT = rf"{_SAFE_CHARS}(?:(?!{BRACKET_MARK})\({_SAFE_CHARS})*+"


def coalesce_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def fill_nulls_with_empty(*columns: str) -> list[str]:
    """Build select expressions that replace nulls with empty strings, preserving column names."""
    return [f"{coalesce_empty(column)} AS {column}" for column in columns]


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches `pattern`. Unlike `$`, this does not allow a trailing line break."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {quoted(anchored)})"


def clean_text(text: str) -> str:
    """Remove footnote markers and normalize minus signs and whitespace. Null becomes an empty string.

    Parenthesized markers are removed in two passes to handle nesting, as in "(a(b))". Most cells
    are plain text and take a fast path that skips all replacements.
    """
    cleaned = text
    for marker in (SYMBOL_MARK, BRACKET_MARK, BRACKET_MARK):
        cleaned = f"regexp_replace({cleaned}, {quoted(marker)}, '')"
    cleaned = f"regexp_replace(replace({cleaned}, {quoted(MINUS_SIGN)}, '-'), {quoted(WHITE_SPACE + '+')}, ' ')"
    is_plain = f"{full_match(text, _PLAIN_TEXT)} AND NOT contains({text}, '  ')"
    return coalesce_empty(f"trim(IF({is_plain}, {text}, {cleaned}))")


def trim_space(text: str) -> str:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    trim_pattern = rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    return f"regexp_replace({text}, {quoted(trim_pattern)}, '')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return full_match(coalesce_empty(text), f"{WHITE_SPACE}*+")


def split_and_clean(text: str, separator: str) -> str:
    """Split on the `separator` regex, clean each part and drop empty parts."""
    return f"array_remove(transform(split({coalesce_empty(text)}, {quoted(separator)}), piece -> {clean_text('piece')}), '')"


def join_distinct(values: str, separator: str) -> str:
    """Concatenate an array's strings in order, skipping nulls, empty strings and duplicates."""
    return (
        f"array_join(array_distinct(array_remove({values}, '')), {quoted(separator)})"
    )


def join_distinct_columns(columns: list[str], separator: str) -> str:
    """Concatenate a few columns like `join_distinct`, without allocating an array and a hash set per row."""
    preceding = (", ".join(["''", *columns[:i]]) for i in range(len(columns)))
    parts = (
        f"IF({column} IN ({seen}), NULL, {column})"
        for column, seen in zip(columns, preceding)
    )
    return f"concat_ws({quoted(separator)}, {', '.join(parts)})"


def distinct_words(text: str, pattern: str = r"\p{L}{2,}") -> str:
    """Extract the distinct matches of `pattern` from the lowercased text."""
    return f"array_distinct(regexp_extract_all(lower({coalesce_empty(text)}), {quoted(pattern)}, 0))"
