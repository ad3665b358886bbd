"""Realign labels with their headlines when a model reply skips a title and shifts all subsequent labels.

Answers are matched to titles on company names and deal value. Feature weights are learned from complete
replies, and each incomplete reply is then aligned by dynamic programming within its own row.
"""

from collections.abc import Callable, Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    array_size,
    col,
    flatten,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from sector_signals.functions.json_values import as_array, as_string
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.text import null_to_empty
from sector_signals.operators.labels import (
    align_labels,
    normalize_labels,
    parse_replies,
)
from sector_signals.scaling.bounded import collect_bounded

# Match levels per feature for an answer-title pair. Each has prior pseudocounts (matching title, non-matching
# title), so that even a small sample of replies gives reasonable weights.
FINDINGS = {
    "names": {
        "none given": (4, 4),
        "absent": (1, 13),
        "similar": (2, 1),
        "present": (13, 2),
    },
    "value": {
        "neither has one": (13, 11),
        "title only": (1, 4),
        "absent": (1, 4),
        "present": (5, 1),
    },
}
# Log-odds penalty for skipping a given title, relative to a reply that is simply truncated.
SKIP_COST = 2.0
# Penalty per title of distance from the preferred position; small enough to act only as a tie-breaker.
_TIE_COST = 2.0**-20

# Log-likelihood ratio of each match level, keyed by feature and ordered as in ``FINDINGS``.
Weights = Mapping[str, Sequence[float]]


def read_realigned(replies: DataFrame) -> DataFrame:
    """Read labels like ``read_replies``, correcting for skipped titles."""
    return realign_labels(parse_replies(replies)).drop("element")


def realign_labels(parsed: DataFrame, skip_cost: float = SKIP_COST) -> DataFrame:
    """Return a validated label and answer index (``element``) per title. Scans the ``parse_replies`` output twice."""
    aligned = with_elements(parsed, learn_weights(parsed), skip_cost)
    labels = normalize_labels(align_labels(aligned, get("elements", col("pos"))))
    return labels.withColumn("element", get("elements", col("pos"))).drop("elements")


def learn_weights(parsed: DataFrame) -> Weights:
    """Estimate weights from complete replies by comparing each answer with its own title and with the next title."""
    complete = _with_match_features(
        parsed.filter(size("answers") == size("titles")), lit(True)
    )
    answers = complete.select(
        "clues.titles", posexplode("clues.answers").alias("pos", "answer")
    )
    pairs = answers.select(
        "answer",
        posexplode(F.slice("titles", col("pos") + 1, 2)).alias("apart", "title"),
    )
    match_levels = {
        feature: level.alias(feature)
        for feature, level in _findings(col("answer"), col("title")).items()
    }
    level_counts = collect_bounded(
        pairs.groupBy("apart", *match_levels.values()).count(),
        "combinations of findings",
    )

    def estimate_probs(feature: str, offset: int) -> list[float]:
        counts = [prior[offset] for prior in FINDINGS[feature].values()]
        for row in (row for row in level_counts if row["apart"] == offset):
            counts[row[feature]] += row["count"]
        return [count / sum(counts) for count in counts]

    return {
        feature: [
            log(p_match / p_nonmatch)
            for p_match, p_nonmatch in zip(
                estimate_probs(feature, 0), estimate_probs(feature, 1)
            )
        ]
        for feature in FINDINGS
    }


def with_elements(
    parsed: DataFrame, weights: Weights, skip_cost: float = SKIP_COST
) -> DataFrame:
    """Add ``elements``, the answer index for each title (null if unanswered). Does not shuffle.

    If a reply has fewer answers than titles, they are assigned in order to distinct titles, maximizing the match score
    minus skip penalties. Alignment is positional when there is no evidence, and for all other replies.
    Among duplicates of a story the skipped title is ambiguous; assuming the middle one misaligns the fewest labels.
    """
    num_answers = array_size("answers")
    num_missing = array_size("titles") - array_size("answers")
    is_incomplete = (num_missing > 0) & (num_answers > 0)
    aligned = _with_match_features(parsed, is_incomplete)
    tie_breakers = {
        "earliest": lambda _: lit(0),
        "latest": lambda _: size("titles"),
        "places": _midpoint_alignment,
    }
    for name, preferred_pos in tie_breakers.items():
        alignment = _find_best_alignment(
            col("clues"), num_missing, weights, skip_cost, preferred_pos
        )
        aligned = aligned.withColumn(
            name, evaluate_once(when(is_incomplete, alignment))
        )

    def get_answer_index(_: Column, pos: Column) -> Column:
        answer_index = nullif(array_position("places", pos), lit(0)).cast("int") - 1
        return when(is_incomplete, answer_index).when(pos < num_answers, pos)

    return aligned.withColumn("elements", transform("titles", get_answer_index)).drop(
        "clues", *tie_breakers
    )


def _find_best_alignment(
    features: Column,
    num_missing: Column,
    weights: Weights,
    skip_cost: float,
    preferred_pos: Callable[[Column], Column],
) -> Column:
    """Return the title index of each answer. After each answer, the DP table holds the best path per skip count."""

    def make_path(score: Column, positions: Column) -> Column:
        return struct(score.alias("score"), positions.alias("places"))

    def extend_paths(dp_table: Column, element: Column) -> Column:
        def append_position(prev_path: Column, skips: Column) -> Column:
            title_pos = element + skips
            match_levels = _findings(
                features["answers"][element], features["titles"][title_pos]
            )
            match_score = sum(
                lit(list(weights[feature]))[level]
                for feature, level in match_levels.items()
            )
            gain = match_score - F.abs(title_pos - preferred_pos(element)) * _TIE_COST
            return make_path(
                prev_path["score"] + gain, array_append(prev_path["places"], title_pos)
            )

        return transform(
            transform(
                dp_table, lambda _, skips: array_max(F.slice(dp_table, 1, skips + 1))
            ),
            append_position,
        )

    initial_table = array_repeat(
        make_path(lit(0.0), array()).cast("struct<score:double,places:array<int>>"),
        num_missing + 1,
    )
    dp_table = aggregate(
        sequence(lit(0), size(features["answers"]) - 1), initial_table, extend_paths
    )
    penalized_paths = transform(
        dp_table,
        lambda path, skips: make_path(
            path["score"] - skips * skip_cost, path["places"]
        ),
    )
    return array_max(penalized_paths)["places"]


def _midpoint_alignment(element: Column) -> Column:
    """Return the earliest position for the first half of the ambiguous answers, and the latest for the rest."""
    earliest = col("earliest")
    latest = col("latest")
    ambiguous = F.filter(
        sequence(lit(0), size(earliest) - 1), lambda i: earliest[i] != latest[i]
    )
    return when(
        element < get(ambiguous, shiftright(size(ambiguous), 1)), earliest
    ).otherwise(latest)[element]


def _with_match_features(parsed: DataFrame, condition: Column) -> DataFrame:
    """Add ``clues``, a struct of match features for ``titles`` and ``answers``; null unless ``condition`` holds."""

    def extract_title_features(title: Column) -> Column:
        text = null_to_empty(title)
        numbers = _numbers(text).alias("numbers")
        has_price = text.contains("$").alias("priced")
        return struct(_normalize_alphanumeric(text).alias("text"), numbers, has_price)

    def extract_answer_features(answer: Column) -> Column:
        name_trigrams = transform(
            as_array(answer, "$.empresas"),
            lambda name: _trigrams(null_to_empty(as_string(name))),
        )
        value = get(_numbers(as_string(answer, "$.valor")), 0)
        return struct(flatten(name_trigrams).alias("trigrams"), value.alias("value"))

    titles = transform("titles", extract_title_features)
    answers = transform("answers", extract_answer_features)
    features = struct(titles.alias("titles"), answers.alias("answers"))
    return parsed.withColumn("clues", evaluate_once(when(condition, features)))


def _findings(answer: Column, title: Column) -> dict[str, Column]:
    """Return each feature's level index in ``FINDINGS``. Names match on trigrams, as the model may misspell them."""
    matched_trigrams = F.filter(
        answer["trigrams"], lambda trigram: title["text"].contains(trigram)
    )
    overlap = try_divide(array_size(matched_trigrams), array_size(answer["trigrams"]))
    value_level = when(array_contains(title["numbers"], answer["value"]), 3).otherwise(
        2
    )
    return {
        "names": when(overlap >= 0.9, 3)
        .when(overlap >= 0.5, 2)
        .when(overlap >= 0, 1)
        .otherwise(0),
        "value": when(answer["value"].isNotNull(), value_level).otherwise(
            title["priced"].cast("int")
        ),
    }


def _normalize_alphanumeric(text: Column) -> Column:
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def _trigrams(name: Column) -> Column:
    return regexp_extract_all(_normalize_alphanumeric(name), lit(r"(?=(.{3}|\A.+))"), 1)


def _numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[0-9]++(?:[.,][0-9]++)*+"), 0)
