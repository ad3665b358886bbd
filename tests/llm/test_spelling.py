"""Test the trie search for spelling variants against brute-force comparison. All words are synthetic."""

import random
from itertools import combinations
from os.path import commonprefix

import pytest

from sector_signals.llm.spelling import group_spellings, word_occurrences
from sector_signals.llm.trie_frontier import near_words
from tests.llm.corpora import make_documents_df, with_clashing_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows


def is_spelling_variant(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    variants = {
        word: [other for other in counts if is_spelling_variant(word, other)]
        for word in counts
    }
    top_variants = {
        word: min(others, key=lambda v: (-counts[v], v))
        for word, others in variants.items()
        if others
    }
    parents = {
        word: variant
        for word, variant in top_variants.items()
        if counts[variant] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(variants[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, counts: dict[str | None, int]):
    return with_clashing_columns(
        frame(
            spark,
            [(word,) for word, n in counts.items() for _ in range(n)],
            "word string",
        )
    )


def test_spelling_groups_match_brute_force(spark, either_path):
    rng = random.Random(1)
    alphabets = ["ab", "ab", "aé\uff5e\U0001f9ec", "1<>"]
    words = {
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 9)))
        for _ in range(900)
    }
    counts = {
        word: rng.choice([1, 1, 2, 2, 3, 4, 8, 9, 17, 40]) for word in sorted(words)
    }
    groups_df = group_spellings(
        make_occurrences_df(spark, counts | {None: 4, "": 4}), min_length=1, min_count=1
    )
    assert_same_rows(collect_sorted_rows(groups_df), reference_spelling_groups(counts))


def test_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(2).choices("abcé", k=100_001))
    positions = (0, 49_999, 50_000, 50_001, 100_000)
    words = {
        word,
        *(
            word[:pos] + replacement + word[pos + 1 :]
            for pos in positions
            for replacement in ("", "x", "xy")
        ),
    }
    pairs_df = near_words(
        frame(spark, [(spelling, 1) for spelling in words], "word string, n bigint")
    )
    pairs = sorted(
        tuple(sorted(pair))
        for pair in collect_sorted_rows(pairs_df, "a.word", "b.word")
    )
    assert pairs == [
        pair for pair in combinations(sorted(words), 2) if is_spelling_variant(*pair)
    ]


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain_counts = {"z" * steps + "k" * (6 - steps): 3 * 2**steps for steps in range(7)}
    other_counts = {
        "house": 3,
        "mouse": 6,
        "louse": 6,
        "douse": 4,
        "rouse": 2,
        "ouse": 50,
        "alone": 3,
    }
    rows_by_word = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            group_spellings(make_occurrences_df(spark, chain_counts | other_counts))
        )
    }
    assert {rows_by_word.pop(word)[1] for word in chain_counts} == {"zzzzzz"}
    assert rows_by_word == {
        "alone": (None, "alone", 3, 0, None),
        "douse": (None, "douse", 4, 3, None),
        "house": ("louse", "louse", 3, 3, 6),
        "louse": (None, "louse", 6, 3, None),
        "mouse": (None, "mouse", 6, 3, None),
    }


def test_tokenization_matches_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE, Straße 4four fiveſix A×B÷C"),
        (None, "Twice"),
        (None, "Twice"),
        (2, None),
        (3, ""),
    ]
    actual = collect_sorted_rows(
        word_occurrences(
            make_documents_df(spark, [*rows, (4, "to " * 300_000 + "FINISH")])
        )
    )
    assert_same_rows(
        actual,
        [(None, "twice")] * 2
        + [(1, "École"), (1, "straße"), (1, "a×b÷c"), (4, "finish")],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            group_spellings(word_occurrences(make_documents_df(spark, [])))
        )
        == []
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        group_spellings(make_occurrences_df(spark, {}), dominance=1)
