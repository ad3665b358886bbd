"""Test SimHash against a reference implementation, and the anchor search against brute-force comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from sector_signals.llm.covering_code import GolayCover
from sector_signals.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_components,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    expected_component_ids,
    generate_text,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def close(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 3


def flip_random_bits(
    value: int, count: int, rng: random.Random, num_low_bits: int = 64
) -> int:
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(num_low_bits), count))
    )


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize("blocks", [1, 2])
def test_fingerprint_has_one_home_anchor_probed_by_its_neighbors(blocks):
    cover = GolayCover(3, blocks)
    rng = random.Random(1)
    for _ in range(300):
        fingerprint = to_signed_int64(rng.getrandbits(64))
        _, anchors, is_home = cover.anchors(np.array([fingerprint]))
        (home_anchor,) = anchors[is_home]
        assert (
            home_anchor
            in cover.anchors(
                np.array([flip_random_bits(fingerprint, 3, rng, 23 * blocks)])
            )[1]
        )


@pytest.mark.parametrize("blocks", [1, 2])
def test_tiling_large_buckets_preserves_connected_components(spark, blocks):
    rng = random.Random(2)
    centers = [to_signed_int64(rng.getrandbits(64)) for _ in range(2)]
    fingerprints = sorted(
        {
            flip_random_bits(center, rng.randrange(2, 5), rng, 30)
            for center in centers * 25
        }
    )
    edges = set(
        collect_sorted_rows(
            find_hamming_edges(
                frame(spark, zip(fingerprints), "fingerprint bigint"),
                3,
                blocks,
                tile_size=4,
            )
        )
    )
    nodes = list(zip(fingerprints, fingerprints))
    assert expected_component_ids(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    ) == expected_component_ids(nodes, close)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        replace_random_words(generate_text(400, n % 2), n % 7, n) for n in range(30)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "two\x0bwords",
        "two words",
        generate_text(20_000, 9),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text"),
        (None, texts[2]),
        (None, "without a name"),
    ]


def test_components_match_brute_force(spark, rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    expected = [
        (*row, component_id)
        for row, component_id in zip(
            fingerprints, expected_component_ids(fingerprints, close)
        )
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 2
    assert_same_rows(
        collect_sorted_rows(simhash_components(make_documents_df(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text_a = generate_text(300, 1)
    text_b = generate_text(300, 2)
    docs_df = make_documents_df(
        spark,
        [
            (5, text_a),
            (4, text_a),
            (4, text_a),
            (4, text_b),
            (None, text_b),
            (None, "x"),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [(4, text_a), (4, text_b), (None, "x"), (8, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(simhash_components(make_documents_df(spark, []))) == []
