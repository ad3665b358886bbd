"""Test collocation extraction against brute-force n-gram counts, using synthetic text."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from sector_signals.llm import pair_tiles
from sector_signals.llm.collocations import (
    PhraseSettings,
    collocations,
    top_collocations,
)
from sector_signals.llm.queries import phrase_collocations
from sector_signals.llm.queries_sql import PHRASE_COLLOCATIONS
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows

COLUMNS = (
    "lang",
    "phrase",
    "occurrences",
    "score",
    "cut",
    "left_count",
    "right_count",
    "lang_words",
)


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        frame(spark, rows, "lang string, text string").repartition(3)
    )


def reference_collocations(rows: list[tuple], settings: PhraseSettings) -> list[tuple]:
    def extract_ngrams(words):
        sizes = range(1, settings.max_words + 1)
        return [
            tuple(words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        ]

    counts, word_totals = Counter(), Counter()
    for lang, text in (
        (("und" if lang is None else lang), text or "") for lang, text in rows
    ):
        for segment in re.split("[.,;:!?\n-\r]", text.encode().lower().decode()):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            counts.update((lang, ngram) for ngram in extract_ngrams(words))
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= settings.min_count
    }
    fragments = {
        (lang, ngram)
        for (lang, words), count in frequent.items()
        for ngram in extract_ngrams(words)
        if ngram != words
        and 100 * count >= settings.fragment_percent * counts[lang, ngram]
    }
    results = []
    for lang, words in frequent.keys() - fragments:
        splits = [
            (
                split_index,
                counts[lang, words[:split_index]],
                counts[lang, words[split_index:]],
            )
            for split_index in range(1, len(words))
        ]
        dice_numerator = 2_000_000 * counts[lang, words]
        min_score_split = min(
            (dice_numerator // (left + right), split_index, left, right)
            for split_index, left, right in splits
        )
        results.append(
            (
                lang,
                " ".join(words),
                counts[lang, words],
                *min_score_split,
                word_totals[lang],
            )
        )
    return results


@pytest.mark.parametrize("weighted", [False, True])
def test_dense_and_sparse_tile_counts_match_reference(weighted):
    rng = np.random.default_rng(1)
    left, right = np.minimum(rng.zipf(1.1, (2, 400_000)) - 1, 2**pair_tiles.ID_BITS - 1)
    weights = rng.integers(1, 2**32, len(left), np.uint32) if weighted else None
    addresses = pair_tiles.encode_pair_addresses(left, right)
    pairs_per_tile = Counter((addresses // pair_tiles.TILE_CELLS).tolist()).values()
    assert (
        1
        < sum(num_pairs >= pair_tiles.DENSE_PAIRS for num_pairs in pairs_per_tile)
        < len(pairs_per_tile)
    )

    expected = Counter()
    for i, pair in enumerate(zip(left.tolist(), right.tolist())):
        expected[pair] += int(weights[i]) if weighted else 1
    distinct, counts = pair_tiles.count_addresses(addresses, weights)
    assert (distinct[1:] > distinct[:-1]).all()
    assert (
        dict(
            zip(
                zip(
                    *(
                        ids.tolist()
                        for ids in pair_tiles.decode_pair_addresses(distinct)
                    )
                ),
                counts.tolist(),
            )
        )
        == expected
    )


def test_top_collocations_drops_fragments_and_breaks_ties(spark):
    rows = [
        (
            "en",
            "New York City. new\tyork  city! NEW YORK city, new york city; new york: york",
        )
    ]
    rows += [(None, "é z, a b. " * 2), ("de", "la la la"), ("de", "x y? x y")]
    result_df = top_collocations(
        make_corpus_df(spark, rows), 1, PhraseSettings(min_count=2)
    )
    assert collect_sorted_rows(result_df, "rank", *COLUMNS) == [
        (1, "de", "x y", 2, 1_000_000, 1, 2, 2, 7),
        (1, "en", "new york city", 4, 888_888, 1, 5, 4, 15),
        (1, "und", "a b", 2, 1_000_000, 1, 2, 2, 8),
    ]


@pytest.mark.parametrize(
    ("settings", "large"),
    [
        (PhraseSettings(min_count=3), False),
        (PhraseSettings(2, 5, 60, block_bytes=9000, pairs_per_shelf=3000), True),
    ],
)
def test_collocations_match_reference_on_edge_cases(spark, request, settings, large):
    if large:
        request.getfixturevalue("large_data_paths")
    rng = random.Random(3)
    vocabulary = [
        "the",
        "The",
        "É",
        "é",
        "a b",
        "x\x00",
        "\U0001f9ec",
        "\uff5e",
        *(f"w{rank}" for rank in range(900)),
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    separators = [*[" "] * 40, "\t", "  ", *".,;:!?\n\v\f\r"]

    def generate_zipf_text(num_words: int) -> str:
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(vocabulary, weights, k=num_words)
        ).strip()

    rows = [
        (
            rng.choice(["en", "pt", "und", "", None]),
            generate_zipf_text(rng.randrange(90)),
        )
        for _ in range(300)
    ]
    rows += [*rows[:5], ("en", None), (None, None), ("fr", ""), ("it", " . ")]
    rows += [("en", generate_zipf_text(20_000)), ("pt", "ha " * 9999)]
    assert_same_rows(
        collect_sorted_rows(
            collocations(make_corpus_df(spark, rows), settings), *COLUMNS
        ),
        reference_collocations(rows, settings),
    )


@pytest.mark.parametrize("rows", [[], [("en", None), ("en", "?"), ("en", "too rare")]])
def test_returns_no_rows_without_frequent_words(spark, rows):
    assert collect_sorted_rows(top_collocations(make_corpus_df(spark, rows), 5)) == []


def test_query_matches_reference_sql(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(sf_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(PHRASE_COLLOCATIONS)
        result_df = phrase_collocations(spark, str(sf_dir))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
