"""Parsing of page lists such as "4-6;9" and of page references in free text."""

from gridharvest.functions.expressions import quoted
from gridharvest.functions.text import (
    WHITE_SPACE,
    full_match,
    coalesce_empty,
    trim_space,
)

# Manifest placeholder for pages that have not been looked up yet.
UNKNOWN_PAGES = "?"
# "p." or "page" followed by up to four digits; case-insensitive and ignores word boundaries.
PAGE_REFERENCE = rf"(?i)(?:p\.|page){WHITE_SPACE}*+([0-9]{{1,4}})"
# Exclusive upper bound on referenced page numbers.
PAGE_REFERENCE_LIMIT = 10_000

_PAGE_OR_RANGE = (
    rf"(?<![^;,]){WHITE_SPACE}*+([0-9]++(?:-[0-9]++)?){WHITE_SPACE}*+(?![^;,])"
)


def _split_and_trim(pages: str, separator: str) -> str:
    return f"array_remove(transform(split({coalesce_empty(pages)}, {quoted(separator)}), piece -> {trim_space('piece')}), '')"


def is_unknown_page_list(pages: str) -> str:
    """Check whether a page list is blank or only a question mark."""
    return f"({trim_space(coalesce_empty(pages))} IN ('', {quoted(UNKNOWN_PAGES)}))"


def page_blocks(pages: str) -> str:
    """Split a page list on semicolons into blocks, each of which is passed to a table parser as a unit."""
    return f"IF({is_unknown_page_list(pages)}, array(), {_split_and_trim(pages, ';')})"


def block_name(block: str) -> str:
    """Sanitize a page block for use in a file name: "4-6, 9" becomes "4_6_9"."""
    return f"coalesce(nullif(btrim(regexp_replace({block}, '[^0-9A-Za-z]+', '_'), '_'), ''), 'pages')"


def parse_page_ranges(pages: str) -> str:
    """Parse a page list into `[first, last]` pairs, one per valid chunk, in ascending order."""
    chunks = f"regexp_extract_all({coalesce_empty(pages)}, {quoted(_PAGE_OR_RANGE)}, 1)"
    bounds = ", ".join(
        f"try_cast(substring_index(chunk, '-', {side}) AS bigint)" for side in (1, -1)
    )
    return f"sort_array(filter(transform({chunks}, chunk -> sort_array(array({bounds}))), ends -> ends[0] IS NOT NULL))"


def disjoint_page_ranges(pages: str) -> str:
    """Return the `parse_page_ranges` result with overlaps removed, which avoids a downstream `distinct`."""
    previous_end = "element_at(runs, -1)[1]"
    return f"""aggregate({parse_page_ranges(pages)}, CAST(array() AS array<array<bigint>>), (runs, ends) -> CASE
        WHEN size(runs) = 0 THEN array(ends)
        WHEN ends[1] > {previous_end} THEN concat(runs, array(array(greatest(ends[0], {previous_end} + 1), ends[1])))
        ELSE runs END)"""


def has_ignored_chunk(pages: str) -> str:
    """Check whether a page list has a non-empty chunk that cannot be parsed, such as "iv" or "4 - 6"."""
    chunks = f"array_remove({_split_and_trim(pages, '[;,]')}, {quoted(UNKNOWN_PAGES)})"
    return f"(size({chunks}) > size({parse_page_ranges(pages)}))"


def format_page_list(page_numbers: str) -> str:
    """Format an array of distinct page numbers as a manifest page list."""
    return f"IF(size({page_numbers}) > 0, array_join(CAST(sort_array({page_numbers}) AS array<string>), ';'), '{UNKNOWN_PAGES}')"


def page_references(text: str) -> str:
    """Extract the page numbers referenced in a text, preserving order and duplicates."""
    return f"CAST(regexp_extract_all({coalesce_empty(text)}, {quoted(PAGE_REFERENCE)}, 1) AS array<int>)"


def page_number(source_page: str) -> str:
    """Cast a parser's page label to a number, or return null unless it is one to nine digits."""
    return f"IF({full_match(source_page, '[0-9]{1,9}')}, try_cast({source_page} AS bigint), NULL)"
