"""Unicode-aware text expressions for headlines, names and outlets."""

import re
from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    transform,
)

from sector_signals.functions.literals import string_array_literal

# Spark's ``trim`` only removes spaces; the ideographic space U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
TITLE_KEY_LENGTH = 60

# Java checks a character class in order, so listing a-z first avoids a Unicode table lookup for most characters.
_WORD_CHARACTERS = r"a-z[\p{L}\p{N}_]"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_start(text: Column | str) -> Column:
    """Trim leading Unicode whitespace. Unlike ``strip``, this does not need to scan the whole string."""
    return ltrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order and accents."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def title_dedup_key(title: Column | str) -> Column:
    """Build a headline deduplication key that ignores case, whitespace and punctuation, truncated to drop suffixes."""
    # Most removed characters are spaces, and a literal replace drops them faster than a regex.
    without_spaces = replace(lower(title), lit(" "))
    return substring(
        regexp_replace(without_spaces, f"[^{_WORD_CHARACTERS}]", ""),
        1,
        TITLE_KEY_LENGTH,
    )


def normalize_domain(domain: Column | str) -> Column:
    """Lowercase a domain and remove any leading ``www.``; null becomes an empty string."""
    return regexp_replace(lower(null_to_empty(domain)), r"\Awww\.", "")


def normalize_names(names: Column | str) -> Column:
    """Trim, lowercase, deduplicate and sort an array of names, dropping empty strings."""
    normalized = transform(names, lambda name: lower(strip(name)))
    return sort_array(array_distinct(array_remove(normalized, "")))


class TermMatcher:
    """Matches any number of words and phrases against text in a single pass.

    A term matches where it appears literally in the lowercased text with no adjacent letter, number or
    underscore. ``scan`` returns only the longest match at each position, which is sufficient: a match for
    "saúde animal" implies "saúde", and ``evidence`` lists the matches that imply a given term.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(
            {term.lower() for term in terms}, key=lambda term: (-len(term), term)
        )

    def scan(self, text: Column | str) -> Column:
        """Return an array of the matched terms; empty for null text."""
        if not self.terms:
            return string_array_literal([])
        pattern = f"[^{_WORD_CHARACTERS}](?=({_build_trie_pattern(self.terms)})(?![{_WORD_CHARACTERS}]))"
        padded = null_to_empty(concat(lit(" "), lower(text)))
        return regexp_extract_all(padded, lit(pattern), 1)

    def evidence(self, terms: Iterable[str]) -> list[str]:
        """Return the possible ``scan`` matches that imply at least one of ``terms``."""
        prefix_patterns = [
            re.compile(re.escape(term.lower()) + r"(?!\w)") for term in terms
        ]
        return sorted(
            {
                matched
                for pattern in prefix_patterns
                for matched in filter(pattern.match, self.terms)
            }
        )

    def proves(self, matches: Column | str, terms: Iterable[str]) -> Column:
        """Check whether the matches returned by ``scan`` imply any of ``terms``."""
        return arrays_overlap(matches, string_array_literal(self.evidence(terms)))


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a longest-match trie regex from distinct terms. Sharing prefixes keeps the cost of extra terms low."""
    prefix = commonprefix(terms)
    if len(terms) == 1:
        return re.escape(prefix)
    suffixes = sorted((term[len(prefix) :] for term in terms), reverse=True)
    branches = [
        _build_trie_pattern(list(branch))
        for _, branch in groupby(suffixes, lambda suffix: suffix[:1])
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(branches)})"
