"""Restore accented letters that a source dropped from a headline, such as 'sade' for 'saúde'.

Uses a noisy channel model in which a headline either arrives intact or loses all its non-ASCII letters. Headlines that
still contain such a letter are therefore intact, and are used to train the word model: which spellings share a
*skeleton* (the lowercase word without non-ASCII letters), and how often each occurs next to each neighbour. All other
headlines are scored as a whole, so a clearly corrupted word such as 'milhes' also disambiguates one such as 'pas'.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    explode,
    get,
    initcap,
    lit,
    log1p,
    lower,
    map_from_arrays,
    map_from_entries,
    md5,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from sector_signals.functions.lists import evaluate_once, collect_ordered_list
from sector_signals.functions.numbers import sum_if
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import top_n_per_key
from sector_signals.sources.scratch import materialize

NON_ASCII_LETTER = r"[\p{L}&&[^A-Za-z]]"

# Split on single characters to leave an empty token wherever a whole word, such as 'à', may have been dropped.
_SEPARATOR = r"[^\p{L}\p{M}]"
_SIDES = ("left", "right")


@dataclass(frozen=True)
class RepairSettings:
    """Noisy channel and smoothing parameters for the word model."""

    # Prior probability that a headline is corrupted.
    damage_rate: float = 0.05
    # Pseudocount for a skeleton being a word itself, even if it appears in no intact headline.
    unseen_count: float = 0.02
    # Co-occurrence count at which a neighbour's evidence has the same weight as a spelling's overall frequency.
    neighbour_smoothing: float = 2.0
    # Keep only the top N spellings per skeleton, since every word in a non-Latin script maps to the empty skeleton.
    spellings_per_skeleton: int = 16


def strip_non_ascii_letters(text: Column | str) -> Column:
    """Remove non-ASCII letters, reproducing the corruption of a lossy source."""
    return regexp_replace(text, NON_ASCII_LETTER, "")


def with_repairs(
    headlines: DataFrame,
    text_col: str = "title",
    settings: RepairSettings = RepairSettings(),
) -> DataFrame:
    """Add ``repaired``, a copy of ``text_col`` with dropped letters restored. Reads ``headlines`` twice.

    Only non-ASCII letters are inserted, nothing is removed, and identical texts get identical repairs. Headlines
    are deduplicated before training the model. Null texts stay null.
    """
    keyed_headlines = headlines.withColumn("_text_id", unhex(md5(text_col)))
    texts = materialize(
        keyed_headlines.select("_text_id", col(text_col).alias("text")).distinct()
    )
    is_intact = col("text").rlike(NON_ASCII_LETTER)
    model = _WordModel(_tokenize_with_context(texts.filter(is_intact)), settings)
    corrections = Lookup(
        _select_corrections(
            model.judge(_tokenize_with_context(texts.filter(~is_intact))),
            settings.damage_rate,
        )
    )
    joined = corrections.join(keyed_headlines, ["_text_id"], "left", stored=True)
    return joined.select(
        *headlines.columns,
        _apply_corrections(col(text_col), col("_fixes")).alias("repaired"),
    )


class _WordModel:
    """Spelling frequencies and neighbour co-occurrence counts for skeletons with at least one non-ASCII spelling."""

    def __init__(self, words: DataFrame, settings: RepairSettings):
        self._settings = settings
        self._spellings = Lookup(self._count_spellings(words))
        known_words = self._spellings.join(words, ["skeleton"], stored=True)
        known_words = known_words.withColumn("spelling", lower("word")).filter(
            (col("spelling") == col("skeleton"))
            | array_contains("spellings.spelling", col("spelling"))
        )
        self._neighbours = Lookup(
            known_words.select("spelling", explode(array(*_SIDES)).alias("context"))
            .groupBy("context", "spelling")
            .agg(F.count("*").alias("n"))
            .groupBy("context")
            .agg(
                map_from_entries(collect_list(struct("spelling", "n"))).alias("counts")
            )
        )

    def judge(self, words: DataFrame) -> DataFrame:
        """Score possibly corrupted words, returning the ``best`` candidate and total ``odds`` against the observed word."""
        joined = self._spellings.join(words, ["skeleton"], stored=True)
        for side in _SIDES:
            joined = self._neighbours.join(
                joined, [side], "left", {"context": side, "counts": f"{side}_counts"}
            )

        def compute_weight(spelling: Column, count: Column) -> Column:
            """Return the unnormalised probability of a spelling given both neighbours, assuming independence."""
            prior = count / col("total")
            context_counts = (
                coalesce(try_element_at(f"{side}_counts", spelling), lit(0))
                for side in _SIDES
            )
            left, right = (
                observed + self._settings.neighbour_smoothing * prior
                for observed in context_counts
            )
            return left * right / prior

        def score_candidate(candidate: Column) -> Column:
            odds = compute_weight(
                candidate["spelling"], candidate["n"]
            ) / compute_weight(col("skeleton"), col("plain"))
            return struct(odds.alias("odds"), candidate["usual"].alias("usual"))

        scored_words = joined.withColumn(
            "options", evaluate_once(transform("spellings", score_candidate))
        )
        total_odds = aggregate("options.odds", lit(0.0), lambda acc, odds: acc + odds)
        return scored_words.select(
            "_text_id",
            "place",
            array_max("options").alias("best"),
            total_odds.alias("odds"),
        )

    def _count_spellings(self, words: DataFrame) -> DataFrame:
        word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
        spelling_counts = word_counts.groupBy(
            lower(strip_non_ascii_letters("word")).alias("skeleton"),
            lower("word").alias("spelling"),
        ).agg(F.sum("n").alias("n"), F.max(struct("n", "word"))["word"].alias("usual"))
        is_unaccented = col("spelling") == col("skeleton")
        order_by = [is_unaccented.desc(), desc("n"), "spelling"]
        # Extra spaces are common in any source, so without context evidence they are as likely as a dropped word.
        pseudocount = when(col("skeleton") == "", F.sum("n")).otherwise(
            self._settings.unseen_count
        )
        return (
            top_n_per_key(
                spelling_counts,
                ["skeleton"],
                order_by,
                self._settings.spellings_per_skeleton,
            )
            .groupBy("skeleton")
            .agg(
                sort_array(
                    collect_list(when(~is_unaccented, struct("spelling", "n", "usual")))
                ).alias("spellings"),
                (sum_if(is_unaccented, "n") + pseudocount).alias("plain"),
                (F.sum("n") + pseudocount).alias("total"),
            )
            .filter(size("spellings") > 0)
        )


def _tokenize_with_context(texts: DataFrame) -> DataFrame:
    """Return one row per ``word`` with its position (``place``), skeleton, and left and right context hashes."""
    tokenized = texts.select(
        "_text_id",
        split("text", _SEPARATOR).alias("words"),
        split(lower(strip_non_ascii_letters("text")), _SEPARATOR).alias("skeletons"),
        _extract_separators("text").alias("separators"),
    )
    words = tokenized.select(
        "_text_id",
        "skeletons",
        "separators",
        posexplode_outer("words").alias("place", "word"),
    )
    position = col("place")
    skeleton = get("skeletons", position)
    context_hashes = (
        xxhash64(
            lit(side),
            skeleton,
            get("separators", separator_idx),
            get("skeletons", neighbour_idx),
        ).alias(side)
        for side, separator_idx, neighbour_idx in zip(
            _SIDES, (position - 1, position), (position - 1, position + 1)
        )
    )
    # A fully dropped word is only detectable from its surrounding spaces and the next word. Blank text is not evidence.
    is_space_delimited = (
        (position == 0) | (get("separators", position - 1) == " ")
    ) & (get("separators", position) == " ")
    informative_words = words.filter(
        (skeleton != "") | (is_space_delimited & (get("skeletons", position + 1) != ""))
    )
    return informative_words.select(
        "_text_id", "place", "word", skeleton.alias("skeleton"), *context_hashes
    )


def _select_corrections(scored_words: DataFrame, damage_rate: float) -> DataFrame:
    """For each text needing repair, map word positions to spellings with probability above 0.5 given the whole text."""
    texts = scored_words.groupBy("_text_id").agg(
        collect_ordered_list("place", struct("place", "best", "odds")).alias("words")
    )
    prior_log_odds = lit(log(damage_rate / (1 - damage_rate)))
    log_odds = aggregate(
        "words.odds", prior_log_odds, lambda acc, odds: acc + log1p(odds)
    )
    likely_corrections = F.filter(
        "words",
        lambda word: col("damaged") * word["best"]["odds"] / (1 + word["odds"]) > 0.5,
    )
    return (
        texts.withColumn("damaged", evaluate_once(1 / (1 + exp(-log_odds))))
        .withColumn("likely", evaluate_once(likely_corrections))
        .filter(size("likely") > 0)
        .select(
            "_text_id",
            map_from_arrays("likely.place", "likely.best.usual").alias("_fixes"),
        )
    )


def _apply_corrections(text: Column, corrections: Column) -> Column:
    """Apply each correction using the first case variant that preserves the word's existing letters."""

    def correct_word(word: Column, position: Column) -> Column:
        spelling = try_element_at(corrections, position)
        all_caps = when(text == upper(text), upper(spelling))
        case_variants = array(
            all_caps, spelling, lower(spelling), initcap(spelling), upper(spelling)
        )
        first_match = get(
            F.filter(
                case_variants,
                lambda candidate: strip_non_ascii_letters(candidate) == word,
            ),
            0,
        )
        return coalesce(when(spelling.isNotNull(), first_match), word)

    words = transform(split(text, _SEPARATOR), correct_word)
    segments = zip_with(
        words,
        _extract_separators(text),
        lambda word, separator: concat_ws("", word, separator),
    )
    return when(corrections.isNull(), text).otherwise(array_join(segments, ""))


def _extract_separators(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_SEPARATOR), 0)
