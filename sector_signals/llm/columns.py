"""Column expressions for text, arrays and spans that run in linear or near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

# Unicode blocks for Thai, Lao, Burmese, Khmer, Japanese and Chinese, which do not separate words with spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}\p{M}]"
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. In scripts without spaces, each character is a token."""
    word_pattern = (
        f"[a-z[{_LETTER_OR_DIGIT}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|{_LETTER_OR_DIGIT}"
    )
    return regexp_extract_all(lower(null_to_empty(text)), lit(word_pattern), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride at each step avoids copying the array once per element."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) - 0.5).cast("int"))
        return when(size(array) < 2, array).otherwise(
            aggregate(steps, array, scan_step)
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        sort_array(spans["start"]),
        lambda s: let(sort_array(spans["end"]), lambda e: merge(s, e)),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps around n sorted, disjoint spans within ``[0, length)``, including empty gaps."""
    return zip_with(
        array_prepend(spans["end"], lit(0)), array_append(spans["start"], length), span
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each code point span. UTF-32 is fixed-width, which avoids scanning from the start."""

    def decode_span(encoded: Column, bounds: Column) -> Column:
        position = bounds["start"] * _CODE_POINT_BYTES + 1
        length = (bounds["end"] - bounds["start"]) * _CODE_POINT_BYTES
        # The decoder strips one leading byte order mark, so prepend one to avoid losing a character of the text.
        return decode(
            concat(lit(_BYTE_ORDER_MARK), encoded.substr(position, length)), "UTF-32"
        )

    encoded_text = encode(make_valid_utf8(text), "UTF-32")
    return let(
        encoded_text,
        lambda encoded: transform(spans, lambda bounds: decode_span(encoded, bounds)),
    )
