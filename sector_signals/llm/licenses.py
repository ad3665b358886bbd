"""License detection by hashing canonicalized text, loosely following the SPDX matching guidelines.

Canonicalization lowercases the text, normalizes spelling, and removes punctuation, list markers, copyright statements
and the holder's name in a non-endorsement clause. The SHA-256 digest of the result is hash-joined to the digests of
known licenses. Matching is therefore exact: any other change in wording, such as an added "not", prevents a match.

The full text is looked up, along with each paragraph and line, to find notices embedded in a document. Any other
span of lines or paragraphs is looked up if its canonical word count equals that of a known license.
A copyright statement extends to the end of its line or to the first known license prefix on that line. An SPDX
expression is expanded to one line per license.
"""

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    get,
    inline_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.license_catalog import iter_known_licenses
from sector_signals.scaling.bounded import collect_distinct_values
from sector_signals.scaling.joins import Lookup

# Spelling variants that do not affect a license's meaning, mapped to their canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}

_WORD_PATTERN = re.compile(r"[^\W_]+|&")
_LIST_MARKER_PATTERN = re.compile(r"\W*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s")
# Require a copyright symbol, year or placeholder so that a wrapped "copyright notice, this list" does not match.
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"[^\w©(]*+(?:©|\(c\)\s*\d{4}|copyright[\s:]*+(?:©|\(c\)|\d{4}|[\[<{]))"
)
_RIGHTS_RESERVED_PHRASE = "all rights reserved"
_PREFIX_WORD_COUNT = 3
_SPDX_TAG_PATTERN = re.compile(r"\W*+spdx-licen[cs]e-identifier\s*:")
_SPDX_OPERATOR_PATTERN = re.compile(r"\s(?:or|and|with)[\s(]")
# The two common variants of the third BSD clause, both of which embed the copyright holder's name.
_NON_ENDORSEMENT_PATTERN = re.compile(
    r"(?:neither the name of (?:\w+ ){1,12}?nor the names of its contributors may|the name of (?:\w+ ){1,12}?may not)"
    r"(?= be used to endorse)"
)
_STANDARD_NON_ENDORSEMENT_CLAUSE = (
    "neither the name of the copyright holder nor the names of its contributors may"
)
_PHRASE_VARIANT_PATTERN = re.compile(
    "|".join([_NON_ENDORSEMENT_PATTERN.pattern, *EQUIVALENT_PHRASES])
)
_SEGMENT_TYPE = pa.struct(
    [
        ("line", pa.int32()),
        ("scope", pa.string()),
        ("digest", pa.binary()),
        ("words", pa.int32()),
    ]
)


def build_standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses and notices as a DataFrame with ``license_id`` and ``text`` columns."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*iter_known_licenses()))), names=["license_id", "text"]
        )
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with an array of license ``matches``.

    Each match has a 1-based starting ``line``, a ``scope`` and a ``license_id``. The scope is the widest of ``text``,
    ``paragraph`` and ``line`` that contains only the license, or ``passage`` for any other span of lines within or
    across paragraphs. ``catalog`` has ``license_id`` and ``text`` columns and replaces the default from
    ``build_standard_catalog``. Rows with the same ID, including null, are grouped and their matches deduplicated.
    Null and empty texts never match, in either the documents or the catalog. Long texts are not truncated.
    """
    catalog = build_standard_catalog(docs.sparkSession) if catalog is None else catalog
    prefixes = frozenset(
        collect_distinct_values(
            catalog, _extract_prefix(col("text")), "opening words of licences"
        )
    )
    entries = catalog.select(
        "license_id", get(_segment_digests(col("text"), prefixes), 0).alias("whole")
    )
    license_lookup = Lookup(
        entries.select("license_id", "whole.digest", "whole.words").distinct()
    )
    lengths = collect_distinct_values(
        license_lookup.table.dropna(), "words", "lengths of licences"
    )
    segments = docs.select(
        "doc_id", _segment_digests(col("text"), prefixes, lengths).alias("units")
    )
    match = when(col("license_id").isNotNull(), struct("line", "scope", "license_id"))
    joined = license_lookup.join(
        segments.select("doc_id", inline_outer("units")).drop("words"),
        ["digest"],
        "left",
    )
    return joined.groupBy("doc_id").agg(sort_array(collect_set(match)).alias("matches"))


def _extract_prefix(text: Column) -> Column:
    def get_prefix(content: pa.Scalar) -> str:
        words = " ".join(
            line
            for _, line in _iter_canonical_lines(
                content.as_py().decode(errors="replace"), ()
            )
        ).split()
        return " ".join(words[:_PREFIX_WORD_COUNT])

    @arrow_udf("string")
    def extract_prefixes(contents: pa.Array) -> pa.Array:
        return pa.array(map(get_prefix, contents), pa.string())

    return extract_prefixes(null_to_empty(text).cast("binary"))


def _segment_digests(
    text: Column, prefixes: Collection[str], lengths: Sequence[int] = ()
) -> Column:
    @arrow_udf(from_arrow_type(pa.list_(_SEGMENT_TYPE)))
    def compute_digests(contents: pa.Array) -> pa.Array:
        segments = [
            list(
                _iter_segments(
                    content.as_py().decode(errors="replace"), prefixes, lengths
                )
            )
            for content in contents
        ]
        return pa.array(segments, pa.list_(_SEGMENT_TYPE))

    return compute_digests(null_to_empty(text).cast("binary"))


def _iter_segments(
    text: str, prefixes: Collection[str], lengths: Sequence[int]
) -> Iterator[tuple[int, str, bytes, int]]:
    """Yield hashed segments: the full text first, then any smaller paragraphs, lines and passages."""
    lines = _iter_canonical_lines(text, prefixes)
    paragraphs = [
        list(group)
        for has_words, group in groupby(lines, lambda line: bool(line[1]))
        if has_words
    ]
    if paragraphs:
        yield _hash_segment(
            "text", [line for paragraph in paragraphs for line in paragraph]
        )
    for paragraph in paragraphs:
        if len(paragraphs) > 1:
            yield _hash_segment("paragraph", paragraph)
        if len(paragraph) > 1:
            yield from (_hash_segment("line", [line]) for line in paragraph)
    if paragraphs and lengths:
        yield from (
            _hash_segment("passage", passage)
            for passage in _iter_passages(paragraphs, lengths)
        )


def _iter_passages(
    paragraphs: list[list[tuple[int, str]]], lengths: Sequence[int]
) -> Iterator[list[tuple[int, str]]]:
    """Yield multi-line spans whose word count is in ``lengths``, which must be sorted.

    Spans that cover exactly one paragraph or the full text are skipped.
    """
    paragraphs = [
        [line for line in paragraph if line[1] != _RIGHTS_RESERVED_PHRASE]
        for paragraph in paragraphs
    ]
    lines = [line for paragraph in paragraphs for line in paragraph]
    excluded_spans = {
        (0, len(lines)),
        *pairwise(accumulate(map(len, paragraphs), initial=0)),
    }
    starts, ends = _line_word_offsets([line for _, line in lines])
    stops_by_offset: dict[int, list[int]] = {}
    for stop, end in enumerate(ends, 1):
        stops_by_offset.setdefault(end, []).append(stop)
    max_end = max(ends, default=0)
    for first, start in enumerate(starts[:-1]):
        for length in lengths[: bisect_right(lengths, max_end - start)]:
            for stop in stops_by_offset.get(start + length, ()):
                if stop > first + 1 and (first, stop) not in excluded_spans:
                    yield lines[first:stop]


def _line_word_offsets(lines: list[str]) -> tuple[list[int], list[int]]:
    """Return each line's start and end offsets in canonical words.

    A phrase replacement affects the word count only of spans that contain the entire phrase.
    """
    matches = list(_PHRASE_VARIANT_PATTERN.finditer(" ".join(lines)))
    word_deltas = [
        0,
        *accumulate(
            _normalize_phrases(match[0]).count(" ") - match[0].count(" ")
            for match in matches
        ),
    ]
    word_offsets = [0, *accumulate(line.count(" ") + 1 for line in lines)]
    boundaries = list(
        zip(word_offsets, accumulate((len(line) + 1 for line in lines), initial=0))
    )
    starts = [
        count + word_deltas[bisect_left(matches, pos, key=re.Match.start)]
        for count, pos in boundaries[:-1]
    ]
    ends = [
        count + word_deltas[bisect_left(matches, pos, key=re.Match.end)]
        for count, pos in boundaries[1:]
    ]
    return starts, ends


def _hash_segment(
    scope: str, lines: list[tuple[int, str]]
) -> tuple[int, str, bytes, int]:
    # "All rights reserved" is part of the preceding copyright statement, so ignore it unless it appears alone.
    lines = [line for line in lines if line[1] != _RIGHTS_RESERVED_PHRASE] or lines[:1]
    normalized = _normalize_phrases(" ".join(line for _, line in lines))
    return (
        lines[0][0],
        scope,
        hashlib.sha256(normalized.encode()).digest(),
        normalized.count(" ") + 1,
    )


def _normalize_phrases(text: str) -> str:
    for phrase, canonical in EQUIVALENT_PHRASES.items():
        text = text.replace(phrase, canonical)
    return (
        _NON_ENDORSEMENT_PATTERN.sub(_STANDARD_NON_ENDORSEMENT_CLAUSE, text)
        if "endorse" in text
        else text
    )


def _iter_canonical_lines(
    text: str, prefixes: Collection[str]
) -> Iterator[tuple[int, str]]:
    """Yield ``(line_number, canonical_line)`` pairs.

    A copyright statement yields an empty line, followed by any license text on the same source line.
    """
    for line_number, line in enumerate(
        unicodedata.normalize("NFKC", text).lower().splitlines(), 1
    ):
        if _COPYRIGHT_LINE_PATTERN.match(line):
            remainder = _trim_to_license_prefix(_canonical_words(line), prefixes)
            if remainder.startswith(_RIGHTS_RESERVED_PHRASE):
                yield from ((line_number, ""), (line_number, _RIGHTS_RESERVED_PHRASE))
                remainder = _trim_to_license_prefix(
                    remainder.removeprefix(_RIGHTS_RESERVED_PHRASE).split(), prefixes
                )
            yield from ((line_number, ""), (line_number, remainder))
        elif tag := _SPDX_TAG_PATTERN.match(line):
            names = _SPDX_OPERATOR_PATTERN.split(
                line[tag.end() :].replace("+", "-or-later")
            )
            yield from (
                (line_number, " ".join(_canonical_words(tag[0] + name)))
                for name in names
            )
        else:
            yield line_number, " ".join(_canonical_words(line))


def _trim_to_license_prefix(words: list[str], prefixes: Collection[str]) -> str:
    starts = (
        start
        for start in range(len(words))
        if " ".join(words[start : start + _PREFIX_WORD_COUNT]) in prefixes
    )
    return " ".join(words[next(starts, len(words)) :])


def _canonical_words(line: str) -> list[str]:
    marker = _LIST_MARKER_PATTERN.match(line)
    words = _WORD_PATTERN.findall(line, marker.end() if marker else 0)
    return list(map(EQUIVALENT_WORDS.get, words, words))
