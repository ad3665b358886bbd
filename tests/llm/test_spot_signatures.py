"""Test spot signatures against a Python reference, and their clusters against brute-force comparison."""

import re

import pytest
from pyspark.sql.functions import array, col, lit, sort_array, xxhash64

from sector_signals.llm.common_words import COMMON_WORDS
from sector_signals.llm.spot_signatures import (
    digest,
    jaccard_similarity,
    cluster_near_duplicates,
    cluster_by_spot_signatures,
    spot_signatures,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    expected_component_ids,
    generate_text,
)
from tests.llm.test_decontamination import shingles_of
from tests.support import assert_same_rows, frame, collect_sorted_rows


def signatures_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    chains = set()
    next_content_words = []
    for word in reversed(words):
        if word not in COMMON_WORDS:
            next_content_words = [word, *next_content_words[:5]]
        elif next_content_words[1::2]:
            chains.add((word, *next_content_words[1::2]))
    return frozenset(chains or {" ".join(words)})


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def test_chains_skip_stopwords_and_truncate_at_end_of_text(spark):
    text = lit("At a rally to kick off a weeklong campaign")
    chains = ["at kick weeklong", "a kick weeklong", "to off campaign", "a campaign"]
    expected = sort_array(
        array(*[xxhash64(*map(lit, chain.split())) for chain in chains])
    )
    assert spark.range(1).select(spot_signatures(text) == expected).first()[0]


def test_signature_jaccard_similarity_matches_reference(spark):
    base = generate_text(200, 1)
    long_text = generate_text(60_000, 2)
    pairs = [
        (base, base.upper()),
        (base, replace_random_words(base, 9, 1)),
        (base, generate_text(200, 3)),
        (long_text, f"{long_text} the very end"),
    ]
    pairs += [
        (None, ""),
        ("", "word"),
        ("one two", "One, two!"),
        ("one two", "two one"),
        ("the " * 50_000, "the"),
    ]
    df = frame(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    df = df.withColumns({column: spot_signatures(col(column)) for column in "ab"})
    result_df = df.select(
        "number", jaccard_similarity(df.a, df.b), digest(df.a) == digest(df.b)
    )
    expected = [jaccard(*map(signatures_of, pair)) for pair in pairs]
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(i, score, score == 1) for i, score in enumerate(expected)],
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_signature_clusters_match_brute_force(spark, threshold):
    texts = [
        replace_random_words(generate_text(size, size), n % 9, n)
        for size in (40, 90, 150)
        for n in range(30)
    ]
    texts += [" ".join(generate_text(400, 5).split()[: 30 + 11 * n]) for n in range(30)]
    texts += [
        " ".join(generate_text(900, 6).split()[7 * n : 7 * n + 120 + n % 5])
        for n in range(0, 60, 2)
    ]
    rows = [
        *enumerate([*texts, None, "", "lonely"]),
        (3, texts[3]),
        (None, texts[40]),
        (None, "nameless"),
    ]
    expected = expected_component_ids(
        [(i, signatures_of(text)) for i, text in rows],
        lambda a, b: jaccard(a, b) >= threshold,
    )
    clusters_df = cluster_by_spot_signatures(make_documents_df(spark, rows), threshold)
    assert_same_rows(
        collect_sorted_rows(clusters_df, "doc_id", "class_id"),
        [(row[0], class_id) for row, class_id in zip(rows, expected)],
    )


@pytest.mark.parametrize(
    "threshold, paths", [(0.8, "spark"), (0.3, "large_data_paths")]
)
def test_near_duplicate_clusters_match_brute_force_shingle_comparison(
    spark, request, threshold, paths
):
    request.getfixturevalue(paths)
    listing = " ".join(f"item{n}" for n in range(100))
    texts = [f"the {listing}", f"the {listing.replace('item1 ', 'other ')}"]
    assert (
        jaccard(*map(signatures_of, texts)) == 0
        and jaccard(*map(shingles_of, texts)) > 0.9
    )
    texts += [
        replace_random_words(generate_text(size, size), n % 4, n)
        for size in (40, 90, 150)
        for n in range(8)
    ]
    texts += [
        " ".join(generate_text(14, 5).split()[:num_words]) for num_words in (12, 14)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                generate_text(200, 7),
                None,
                "",
                "?!",
                "one two",
                "One, two!",
                "two one",
            ]
        )
    ]
    rows += [(3, texts[3]), (3, texts[20]), (None, texts[12]), (None, "nameless")]
    shingle_sets = [
        (doc_id, frozenset(shingles_of(text) or {()})) for doc_id, text in rows
    ]
    expected = expected_component_ids(
        shingle_sets, lambda a, b: jaccard(a, b) >= threshold
    )
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), threshold)
    assert_same_rows(
        collect_sorted_rows(clusters_df, "doc_id", "class_id"),
        [(row[0], class_id) for row, class_id in zip(rows, expected)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(cluster_by_spot_signatures(make_documents_df(spark, [])))
        == []
    )
    assert (
        collect_sorted_rows(cluster_near_duplicates(make_documents_df(spark, []))) == []
    )
