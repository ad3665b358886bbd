"""Language-agnostic document features that distinguish prose from lists, all-caps text, symbol noise and repetition."""

import math
import operator
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.common_words import COMMON_WORDS

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL, _OTHER = range(8)
_CLASS_OF_CATEGORY = {
    "L": _LETTER,
    "M": _LETTER,
    "N": _DIGIT,
    "P": _PUNCTUATION,
    "S": _SYMBOL,
}
# Text length at which features get half weight, so one uppercase letter does not make a short text look all-caps.
_HALF_EVIDENCE_CHARACTERS = 150


def extract_text_features(text: Column) -> Column:
    """Return a text's features as a fixed-length array of doubles. Null is treated as empty text.

    The last element is a confidence weight that grows from 0 to 1 with text length. All other features are scaled by it.
    """
    char_classes = np.array(
        [_character_class(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )

    @arrow_udf("array<double>")
    def features_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_features(content.as_py(), char_classes) for content in contents],
            pa.list_(pa.float64()),
        )

    return features_udf(null_to_empty(text).cast("binary"))


def _character_class(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:":
        return _STOP
    return (
        _CAPITAL
        if character.isupper()
        else _CLASS_OF_CATEGORY.get(unicodedata.category(character)[0], _OTHER)
    )


def _compute_features(content: bytes, char_classes: np.ndarray) -> list[float]:
    text = content.decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=_OTHER + 1
    )
    words = text.lower().split()
    lines = text.splitlines()
    word_counts = Counter(words)
    char_stats = [
        *class_counts[_CAPITAL:].tolist(),
        sum(map(len, lines)) - sum(map(len, set(lines))),
        max(0, len(content) // 2 - len(zlib.compress(content, 1))),
    ]
    word_stats = [
        sum(word_counts[word] for word in COMMON_WORDS.intersection(word_counts)),
        max(word_counts.values(), default=1) - 1,
        len(words) - len(word_counts),
        sum(map(operator.eq, words, words[1:])),
        sum(map(operator.eq, words, words[2:])),
        text.count("\n"),
    ]
    num_chars = max(len(text), 1)
    num_words = max(len(words), 1)
    ratios = [count / num_chars for count in char_stats] + [
        count / num_words for count in word_stats
    ]
    confidence = len(text) / (len(text) + _HALF_EVIDENCE_CHARACTERS)
    return [
        confidence * feature
        for feature in (*ratios, math.log(num_chars / num_words), 1)
    ]
