"""Test writing and reading WARC files, and assembling captures from crawlers with different linking conventions."""

import gzip
import hashlib
import os
import random
import re

import pytest
from pyspark.sql.functions import col, regexp_extract

from sector_signals.llm.queries import archived_captures
from sector_signals.llm.warc import assemble_captures
from sector_signals.llm.warc_records import read_records
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    headers = [f"WARC-Type: {record_type}", f"warc-record-id:\r\n <{record_id}>"]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, tmp_path):
    # Synthetic pages: one body mimics a WARC record, and one URL attempts header injection.
    large = "é" * 500
    small = "x" * 999
    huge = "y" * (17 << 20)
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    pages = [
        (1, "http://a.example/", large),
        (9, None, large),
        (9, None, large),
        (None, "http://b.example/", large),
    ]
    pages += [
        (2, "u", small),
        (3, "u", small),
        (4, "u", None),
        (5, "u\r\nWARC-Type: x", ""),
    ]
    pages += [(6, "u", fake_record), (7, "", huge)]
    with_clashing_columns(frame(spark, pages, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = archived_captures(spark, str(tmp_path), f"{tmp_path}/archive")

    types_and_refs = [
        ("revisit", 9),
        ("response", None),
        ("revisit", 9),
        ("revisit", 9),
        *[("response", None)] * 6,
    ]
    payloads = [(html or "").encode() for _, _, html in pages]
    expected = [
        (page[0], len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref, 1)
        for page, payload, type_and_ref in zip(pages, payloads, types_and_refs)
    ]
    assert_same_rows(collect_sorted_rows(result_df.drop("target_uri")), expected)
    responses_df = read_records(spark, f"{tmp_path}/archive").filter(
        "record_type = 'response'"
    )
    assert {
        payload for (payload,) in collect_sorted_rows(responses_df, "payload")
    } == set(payloads)
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archive").glob("*.warc.gz")
    )
    assert len(
        set(re.findall(rb"WARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>\r\n", content))
    ) == 3 * len(pages)


def test_records_link_bidirectionally_transitively_and_across_files(spark, tmp_path):
    first = [
        ("request", "q1", "r1"),
        ("metadata", "m1", "q1"),
        ("response", "r2", "q2"),
        ("metadata", "m2", "q2"),
    ]
    second = [
        ("response", "r1"),
        ("request", "q2"),
        ("metadata", "n2", "r2"),
        ("request", "q1", "r1"),
    ]
    second += [
        ("warcinfo", "info"),
        ("request", "lost", "gone"),
        ("resource", "a-shot", "r1"),
    ]
    (tmp_path / "first.warc").write_bytes(
        b"".join(make_warc_record(*record) for record in first)
    )
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(gzip.compress(make_warc_record(*record)) for record in second)
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    id_columns = [
        col(f"{name}.record_id").alias(name)
        for name in ("response", "requests", "metadata", "others")
    ]
    assert collect_sorted_rows(captures_df.select("capture_id", *id_columns)) == [
        ("<a-shot>", "<a-shot>", [], [], []),
        ("<info>", None, [], [], ["<info>"]),
        ("<lost>", None, ["<lost>"], [], []),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"], []),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>", "<n2>"], []),
    ]


def test_reports_corruption_after_valid_records(spark, tmp_path):
    # Deliberately corrupt files: a truncated block, a truncated gzip member, and trailing garbage.
    valid = make_warc_record("resource", "sound", block=b"abc")
    second = make_warc_record("resource", "cut", block=b"d" * 99)
    (tmp_path / "block.warc").write_bytes(valid + second[:-50])
    (tmp_path / "member.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(second)[:30]
    )
    (tmp_path / "stray.warc").write_bytes(valid + b"stray text")
    assert (
        collect_sorted_rows(read_records(spark, str(tmp_path)), "record_type")
        == [("damaged",)] * 3 + [("resource",)] * 3
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_reader_recovers_after_corruption(spark, tmp_path, whole_file_bytes):
    # Files are deliberately corrupted in the middle or at the start. Random bytes make gzip members span several reads.
    block = random.Random(1).randbytes(200_000)
    before, corrupt, after = (
        make_warc_record("resource", name, block=block)
        for name in ("before", "broken", "after")
    )
    before_gz, corrupt_gz, after_gz = map(gzip.compress, (before, corrupt, after))
    files = {
        "cut.warc": before + corrupt[:-5000] + after,
        "stray.warc": before + b"stray\ntext" + after,
        "length.warc.gz": before_gz
        + gzip.compress(corrupt.replace(b": 200000", b": " + b"9" * 15))
        + after_gz,
        "cut.warc.gz": before_gz + corrupt_gz[:-5000] + after_gz,
        "flipped.warc.gz": before_gz
        + corrupt_gz[:9000]
        + bytes([corrupt_gz[9000] ^ 1])
        + corrupt_gz[9001:]
        + after_gz,
        "start.warc.gz": corrupt_gz[1:] + before_gz + after_gz,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(before + after))
    records_df = read_records(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    valid_counts_df = (
        records_df.filter("error IS NULL")
        .groupBy("record_id", "payload_digest")
        .count()
    )
    digest = hashlib.sha1(block).hexdigest()
    assert collect_sorted_rows(valid_counts_df) == [
        ("<after>", digest, len(files) + 1),
        ("<before>", digest, len(files) + 1),
    ]
    corrupt_files_df = records_df.filter("error IS NOT NULL").select(
        regexp_extract("record_id", "([^/]*)#", 1)
    )
    assert collect_sorted_rows(corrupt_files_df) == [(name,) for name in sorted(files)]


def test_reads_entire_file_larger_than_max_row_size(spark, tmp_path):
    block_size, num_records = 32 << 20, 65
    with open(tmp_path / "large crawl.warc", "wb") as file:
        for i in range(num_records):
            file.write(
                make_warc_record("resource", str(i)).replace(
                    b": 0\r\n", b": %d\r\n" % block_size
                )[:-4]
            )
            # Seek past the block to create a sparse file, so the zeros use no disk space.
            file.seek(block_size, os.SEEK_CUR)
            file.write(b"\r\n\r\n")
    records_df = read_records(spark, str(tmp_path), keep_payloads=False)
    assert collect_sorted_rows(records_df.groupBy("payload_digest").count()) == [
        (hashlib.sha1(bytes(block_size)).hexdigest(), num_records)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_rows(archived_captures(spark, str(tmp_path))) == []
