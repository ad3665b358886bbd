"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import re

import pytest
from pyspark.sql.functions import col, xxhash64

from sector_signals.llm.decontamination import (
    find_contamination,
    count_documents_per_item,
    drop_contaminated,
    apply_bloom_filter,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles_of(text: str | None, length: int = 5) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


@pytest.mark.parametrize(
    "threshold, paths", [(0.8, "spark"), (0.4, "large_data_paths")]
)
def test_find_contamination_matches_brute_force(spark, request, threshold, paths):
    request.getfixturevalue(paths)
    items = [
        (size, generate_text(size, size)) for size in (3, 5, 9, 14, 19, 20, 36, 70, 300)
    ]
    texts = [
        f"{generate_text(50, n)} {replace_random_words(text, n % 3, n)} {generate_text(9, -n)}"
        for n in range(1, 7)
        for _, text in items
    ]
    texts += [" ".join(items[3][1].split()[:num_words]) for num_words in (11, 12, 13)]
    texts += [
        f"{generate_text(60_000, 1)} {items[2][1].upper().replace(' ', ', ')}",
        items[0][1],
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (None, items[4][1]),
        (500, items[5][1]),
        (500, items[5][1]),
        (500, "clean"),
    ]
    items += [items[1], (400, None), (401, "?!"), (402, items[2][1])]

    def compute_expected_matches(text: str | None) -> list[dict]:
        doc_shingles = set().union(
            *[shingles_of(text, length) for length in range(1, 6)]
        )
        scores = {
            item_id: len(doc_shingles & item_shingles) / len(item_shingles)
            for item_id, item_text in items
            if (item_shingles := shingles_of(item_text))
        }
        return [
            {"item_id": item_id, "containment": score}
            for item_id, score in sorted(scores.items())
            if score >= threshold
        ]

    matches_df = find_contamination(
        make_documents_df(spark, rows),
        with_clashing_columns(frame(spark, items, BENCHMARK_SCHEMA)),
        threshold,
    )
    assert_same_rows(
        collect_sorted_rows(matches_df),
        [(doc_id, compute_expected_matches(text)) for doc_id, text in rows],
    )


def test_detects_items_shorter_than_shingle_length_in_longer_documents(
    spark, either_path
):
    benchmark_df = frame(
        spark,
        [(1, "zebra"), (2, "red fox"), (3, "one small step"), (4, "to be or not")],
        BENCHMARK_SCHEMA,
    )
    texts = [
        f"Zebra! {generate_text(30, 1)}",
        f"{generate_text(30, 2)} RED, fox {generate_text(30, 3)}",
        f"{generate_text(30, 4)} one small step",
    ]
    texts += [
        "to be or not to be",
        "a red fox",
        f"fox red zebras one small {generate_text(30, 5)} to be or",
    ]
    matches_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    ).select("doc_id", "matches.item_id")
    assert collect_sorted_rows(matches_df) == list(
        enumerate([[1], [2], [3], [4], [2], []])
    )


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    benchmark_df = frame(
        spark, [(1, "法国的首都是哪个城市"), (2, "เมืองหลวงของไทย")], BENCHMARK_SCHEMA
    )
    texts = [
        "老师问法国的首都是哪个城市然后等待",
        "ครูถามว่าเมืองหลวงของไทยคือ",
        "法国的城市很多",
    ]
    matches_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    ).select("doc_id", "matches.item_id")
    assert collect_sorted_rows(matches_df) == list(enumerate([[1], [2], []]))


def test_logs_items_matching_large_fraction_of_corpus(spark, caplog):
    benchmark_df = frame(
        spark, [(7, "The."), (8, generate_text(30, 1))], BENCHMARK_SCHEMA
    )
    matches_df = find_contamination(
        make_documents_df(
            spark,
            [(doc_id, f"the {generate_text(30, doc_id)}") for doc_id in range(40)],
        ),
        benchmark_df,
    )
    assert collect_sorted_rows(count_documents_per_item(matches_df)) == [
        (7, 40),
        (8, 1),
    ]
    assert caplog.messages == ["Benchmark item 7 seems to be in 40 of 40 documents."]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_members = 4_000_000
    num_non_members = 1_000_000
    hashes_df = spark.range(num_members + num_non_members).select(
        (col("id") < num_members).alias("wanted"), xxhash64("id").alias("hash")
    )
    passed_counts = dict(
        collect_sorted_rows(
            apply_bloom_filter(hashes_df, hashes_df.filter("wanted"))
            .groupBy("wanted")
            .count()
        )
    )
    assert (
        passed_counts[True] == num_members
        and passed_counts[False] < num_non_members / 80
    )


def test_drops_only_contaminated_rows_with_null_item_id(spark):
    item_text = generate_text(20, 1)
    docs_df = make_documents_df(
        spark, [(1, f"before {item_text} after"), (1, "clean"), (2, None), (2, None)]
    )
    clean_df = drop_contaminated(
        docs_df, frame(spark, [(None, item_text)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a text")]),
            frame(spark, [], BENCHMARK_SCHEMA),
        )
    ) == [(1, [])]
    assert (
        collect_sorted_rows(
            find_contamination(
                make_documents_df(spark, []),
                frame(spark, [(1, "an item")], BENCHMARK_SCHEMA),
            )
        )
        == []
    )
