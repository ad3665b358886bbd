"""Test suffix array construction and substring deduplication against brute-force reference implementations."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from sector_signals.llm.direct_files import direct_uri
from sector_signals.llm.induced_sort import sort_suffixes
from sector_signals.llm.repeat_shards import judge
from sector_signals.llm.repeated_substrings import remove_repeats
from sector_signals.llm.spilling import PageStore
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def assert_valid_suffix_array(text: bytes, store: PageStore) -> None:
    text += b"\0"
    suffix_array, lcp_array = np.concatenate(
        list(sort_suffixes(store, [np.frombuffer(text, np.uint8)], 256)), axis=1
    )
    expected = sorted(range(len(text)), key=lambda offset: text[offset:], reverse=True)
    assert suffix_array.tolist() == expected
    assert lcp_array[1:].tolist() == [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"a" * 70,
        b"ab" * 40,
        b"mississippi",
        b"zyxw",
        b"abcd",
        b"\xff\x01" * 3,
    ],
)
def test_suffix_array_edge_cases(tmp_path, text):
    with PageStore(str(tmp_path), 1 << 14) as store:
        assert_valid_suffix_array(text, store)


def test_suffix_array_of_random_text_across_memory_limits(tmp_path):
    rng = random.Random(1)
    for _ in range(30):
        pattern = bytes(
            rng.choices(b"abcdefgh"[: rng.choice([2, 3, 8])], k=rng.randrange(1, 70))
        )
        with PageStore(str(tmp_path), rng.choice([1 << 12, 1 << 15, 1 << 24])) as store:
            assert_valid_suffix_array(
                pattern * rng.randrange(1, 4) + pattern[:9], store
            )


def test_queues_over_memory_limit_spill_to_disk_and_clean_up(tmp_path):
    text = (generate_text(1700, 1) * 2).encode()
    with PageStore(tmp_path.as_uri(), 1 << 17) as store:
        assert_valid_suffix_array(text, store)
        assert store.spilled_bytes > 4 * store.memory
    assert not list(tmp_path.iterdir())


def test_direct_uri_normalizes_spill_paths_and_rejects_unsupported_schemes():
    spill_dirs = ["s3a://bucket/a b", "file:/tmp/50%", "hdfs://node:8020/x"]
    assert list(map(direct_uri, spill_dirs)) == [
        "s3://bucket/a%20b",
        "file:///tmp/50%25",
        "hdfs://node:8020/x",
    ]
    with pytest.raises(ValueError, match="cannot open oss://bucket"):
        direct_uri("oss://bucket/x")


def brute_force_repeated_substrings(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        duplicate_mask = [False] * (len(content) + 1)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = [True] * length
            seen.add(content[start : start + length])
        boundaries = [
            offset
            for offset in range(len(duplicate_mask))
            if duplicate_mask[offset] != duplicate_mask[offset - 1]
        ]
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results[doc_id] = (
            doc_id,
            len(content),
            spans,
            bytes(
                b
                for b, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize("length, crowd_bytes", [(100, 1 << 16), (100, 400), (7, 50)])
def test_remove_repeats_matches_brute_force(spark, length, crowd_bytes):
    base_text = generate_text(150, 1)
    passage = generate_text(30, 2)
    long_text = generate_text(9000, 3)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id % 4, doc_id))
        for doc_id in range(10, 30)
    ]
    rows += [
        (doc_id, f"{generate_text(20, doc_id)} {passage} {generate_text(5, -doc_id)}")
        for doc_id in range(30, 50)
    ]
    rows += [(1, None), (2, ""), (3, "ü" * 5000), (4, "ab " * 3000), (9, "-" * 9000)]
    rows += [(5, long_text), (-6, long_text[20_000:31_000])]
    rows += [(7, generate_text(60, 7))] * 2 + [
        (None, generate_text(60, 7) + " and more")
    ]
    rows += [
        (60, "0123456789" * 3 + "z" * 70),
        (61, "<" + "0123456789" * 3 + "z" * 70),
        (62, "123456789" + "z" * 90),
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows),
        length,
        crowd_bytes,
        shard_bytes=20_000,
        memory_bytes=1 << 22,
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_repeated_substrings(rows, length)
    )


@pytest.mark.parametrize("memory", [1 << 14, 1 << 24])
def test_detects_all_repeats_in_shard_with_near_duplicate_passages(tmp_path, memory):
    rng = random.Random(memory)
    for length in (1, 4, 10, 25) * 3:
        phrase = "".join(rng.choices("abcdef", k=length + 1))
        prefixes = [
            phrase[: rng.choice([length // 2, length - 1, length])] for _ in range(8)
        ]
        texts = [
            prefix.join("".join(rng.choices("ghijklmn", k=length)) for _ in range(2))
            for prefix in prefixes
        ]
        rows = list(
            enumerate([*texts, "z" * (length + 1), "xy" * length, phrase[1:], phrase])
        )
        routing_fields = {
            "variant": 0,
            "start": 0,
            "home": 0,
            "sliced": False,
            "shard": 0,
        }
        shard = pa.Table.from_pylist(
            [
                routing_fields | {"doc_id": doc_id, "content": text.encode()}
                for doc_id, text in rows
            ]
        )
        actual_spans = pa.Table.from_batches(
            judge(shard.to_batches(5), length, str(tmp_path), memory)
        ).to_pylist()
        expected_spans = [
            span | {"doc_id": row[0]}
            for row in brute_force_repeated_substrings(rows, length)
            for span in row[2]
        ]
        actual_offsets, expected_offsets = (
            {
                (span["doc_id"], offset)
                for span in spans
                for offset in range(span["start"], span["end"])
            }
            for spans in (actual_spans, expected_spans)
        )
        assert actual_offsets == expected_offsets


def test_shards_in_same_task_are_sorted_independently(spark):
    rows = [
        (doc_id, replace_random_words(generate_text(200, doc_id // 3), 2, doc_id))
        for doc_id in range(150)
    ]
    assert_same_rows(
        collect_sorted_rows(
            remove_repeats(make_documents_df(spark, rows), shard_bytes=1000)
        ),
        brute_force_repeated_substrings(rows, 100),
    )


def test_keeps_shared_passage_once_for_duplicate_doc_ids(spark):
    passage = generate_text(40, 1)
    result_df = remove_repeats(
        make_documents_df(spark, [(1, f"A{passage}"), (1, f"B{passage}")])
    )
    assert sorted(
        len(retained_bytes)
        for (retained_bytes,) in collect_sorted_rows(result_df, "kept")
    ) == [1, len(passage.encode()) + 1]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeats(make_documents_df(spark, []))) == []
