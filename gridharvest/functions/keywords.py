"""Single-pass matching of multiple keywords in a text."""

from collections.abc import Collection, Iterable
from itertools import groupby, islice, pairwise
from os.path import commonprefix

from gridharvest.functions.expressions import quoted

# Maximum characters per keyword in the trie. Each branching node adds a nesting level to the regex, so depth is capped.
TRIE_DEPTH = 200


def find_keywords(text: str, keywords: Collection[str]) -> str:
    """Return a distinct array containing every keyword found in the text, including substring and overlapping matches.

    The keyword trie is compiled into a single regex that uses a lookahead to find the longest keyword at each position.
    Shorter keywords at the same position are prefixes of that match. They are added by length, so the array may also
    contain a few prefixes that are not keywords. Keywords longer than `TRIE_DEPTH` are checked in full only in texts
    that contain their truncated prefix.
    """
    sorted_words = sorted({keyword[:TRIE_DEPTH] for keyword in keywords} - {""})
    # A cheap check of the first three characters rejects most positions before any branch is tried.
    prefilter = "".join(
        f"[{_escape_regex(sorted(set(chars)))}]"
        for chars in islice(zip(*sorted_words), 3)
    )
    pattern = (
        f"(?={prefilter})(?=({_build_trie_pattern(sorted_words)}))"
        if sorted_words
        else "(?!)"
    )
    lengths = {
        len(word)
        for word, next_word in pairwise(sorted_words)
        if next_word.startswith(word)
    } | {TRIE_DEPTH}
    candidates = f"transform(array({', '.join(map(str, sorted(lengths)))}), n -> left(longest, n))"
    if long_keywords := sorted(
        {keyword for keyword in keywords if len(keyword) > TRIE_DEPTH}
    ):
        confirmed = f"filter(array({quoted(*long_keywords)}), word -> startswith(word, longest) AND contains({text}, word))"
        candidates = f"concat({candidates}, IF(length(longest) = {TRIE_DEPTH}, {confirmed}, array()))"
    longest_matches = (
        f"array_distinct(regexp_extract_all({text}, {quoted(pattern)}, 1))"
    )
    return f"array_distinct(flatten(transform({longest_matches}, longest -> {candidates})))"


def _build_trie_pattern(sorted_words: list[str]) -> str:
    """Build a longest-match regex from distinct sorted words. At most one branch of each alternation can match."""
    prefix = commonprefix(sorted_words)
    suffixes = [word[len(prefix) :] for word in sorted_words if word != prefix]
    branches = [
        _build_trie_pattern(list(branch))
        for _, branch in groupby(suffixes, key=lambda suffix: suffix[0])
    ]
    alternation = (
        f"(?:{'|'.join(branches)}){'?' if sorted_words[0] == prefix else ''}"
        if branches
        else ""
    )
    return _escape_regex(prefix) + alternation


def _escape_regex(chars: Iterable[str]) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):x}}}"
        for char in chars
    )
