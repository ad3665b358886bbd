"""Test encoding and decoding against the sentencepiece library. All texts are synthetic."""

import hashlib
import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from sector_signals.llm.backtracking import BacktrackingEncoder
from sector_signals.llm.piece_model import parse_model
from sector_signals.llm.queries import PIECE_MODEL, piece_round_trip
from sector_signals.llm.sentence_pieces import PieceTokenizer, TextDecoder, TextEncoder
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_same_rows, frame, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "▁marks ▁▁ of spaces▁",
    "<s>control</s> <unk> <0x41>",
    "tabs\tand\r\nlines\n\n});\r\x00\x7f",
    "ação e\u0301 日本語の文 \U0001f9ec\U0010ffff \ufeff\ufffd",
    *(" " * count + "word" for count in range(40)),
]
# Serialized protobuf fields that override a model's settings when appended to its file.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
SQUEEZED_SPACES = b"\x1a\x02\x20\x01"
UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_path))


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while candidates := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: (scores[symbols[i] + symbols[i + 1]], -i))
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return symbols


def test_backtracking_matches_reference_bpe_for_random_scores():
    """Cover vocabularies with tied scores, unreachable pieces, and pieces that score higher than their parts."""
    pieces = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in product("ab", repeat=length)
    ]
    for seed in range(150):
        rng = random.Random(seed)
        scores = {piece: -rng.randrange(6) for piece in rng.sample(pieces, seed % 50)}
        encoder = BacktrackingEncoder(scores)
        for length in range(30):
            text = "".join(rng.choices("abc", [5, 5, 1], k=length))
            assert encoder.split(text) == reference_bpe_merge(text, scores)


def test_backtracks_from_longest_match_when_suffix_changes_merges():
    encoder = BacktrackingEncoder({"ab": -3, "bc": -2, "cd": -1, "de": 0})
    assert encoder.split("abcd") == ["ab", "cd"]
    assert encoder.split("abcde") == ["a", "bc", "de"]


@pytest.mark.parametrize("change", [b"", NO_LEADING_SPACE])
def test_encoding_random_pieces_and_bytes_matches_sentencepiece(model_path, change):
    model_bytes = model_path.read_bytes() + change
    rng = random.Random(1)
    model = parse_model(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    fragments = [*model.surfaces, *[b" "] * 6000, *model.surfaces[:1000] * 10]
    texts = [b"".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts += [text.encode() for text in EDGE_CASE_TEXTS] + model.surfaces
    assert TextEncoder(model).encode(
        texts, begin=False, end=False
    ).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("change", [b"", NO_LEADING_SPACE])
def test_decoding_random_ids_matches_sentencepiece(model_path, change):
    model_bytes = model_path.read_bytes() + change
    rng = random.Random(2)
    model = parse_model(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    decoder = TextDecoder(model)
    candidate_ids = [*range(600), *[0, 1, 2, model.ids[" "], model.byte_ids[32]] * 30]
    for ids in (rng.choices(candidate_ids, k=rng.randrange(1, 8)) for _ in range(3000)):
        assert decoder.decode(pa.array(ids)) == reference.decode(ids)


@pytest.mark.parametrize("change", [b"", NO_LEADING_SPACE])
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(model_path, change):
    user_pieces = [
        "<turn>",
        "<turn>end",
        "n>e",
        "▁[mask]▁",
        "\n\n",
        "\U0001f9ec",
        "(a|b)*",
        "heth",
        "no match",
    ]
    entries = [
        bytes([0x0A, len(piece)]) + piece + b"\x18\x04"
        for piece in map(str.encode, user_pieces)
    ]
    model_bytes = (
        model_path.read_bytes()
        + change
        + b"".join(bytes([0x0A, len(entry)]) + entry for entry in entries)
    )
    model = parse_model(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    rng = random.Random(3)
    fragments = [
        *user_pieces,
        "[mask]",
        "<tur",
        "end",
        "the",
        "t",
        "e",
        "\n",
        " ",
        " ",
        "ção",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]

    encoded = TextEncoder(model).encode(
        [text.encode() for text in texts], begin=False, end=False
    )
    assert encoded.to_pylist() == reference.encode(texts)
    assert TextDecoder(model).decode_all(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]
    assert set(map(reference.piece_to_id, user_pieces[:-1])) <= set(
        encoded.values.to_pylist()
    )


def test_rejects_unsupported_or_truncated_models(model_path):
    model_bytes = model_path.read_bytes()
    cases = {
        "merge type": model_bytes + UNIGRAM,
        "squeezes": model_bytes + SQUEEZED_SPACES,
        "cut off": model_bytes[:-3],
    }
    for error_pattern, invalid_model in cases.items():
        with pytest.raises(ValueError, match=error_pattern):
            parse_model(invalid_model)


def test_edge_case_rows_preserve_columns_and_match_sentencepiece(
    spark, model_path, library
):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(900_000, 1),
        "a" * 200_001,
        " " * 50_000,
    ]
    docs_df = make_documents_df(
        spark, [(None if text == "twice" else i, text) for i, text in enumerate(texts)]
    )
    tokenizer = PieceTokenizer(spark, model_path)
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text")).withColumn(
        "back", tokenizer.decode("ids")
    )
    assert encoded_df.columns == [*docs_df.columns, "ids", "back"]
    rows = encoded_df.select("text", "ids", "back").toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["back"] == library.decode(row["ids"])


def test_handles_nulls_and_empty_input(spark, model_path):
    tokenizer = PieceTokenizer(spark, model_path)
    ids_df = frame(
        spark, [(1, None), (2, []), (3, [None, 272])], "place int, ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select("place", tokenizer.decode("ids"))) == [
        (1, ""),
        (2, ""),
        (3, "the"),
    ]
    round_trip_df = make_documents_df(spark, [(1, None), (2, "the")]).select(
        tokenizer.round_trip("text", begin=False).alias("trip")
    )
    assert collect_sorted_rows(round_trip_df, "trip.*") == [
        (b"\x02\x00\x00\x00", ""),
        (b"\x10\x01\x00\x00\x02\x00\x00\x00", "the"),
    ]
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(
                tokenizer.decode(tokenizer.encode("text"))
            )
        )
        == []
    )
    assert collect_sorted_rows(
        make_documents_df(spark, [(1, None)]).select(
            tokenizer.encode(col("text"), end=False)
        )
    ) == [([1],)]


def test_round_trip_query_encodes_each_sample_document_once(
    spark, sample_data, library
):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    data_dir = sample_data / "sf0.01"
    result_df = piece_round_trip(spark, str(data_dir))
    assert_same_rows(
        collect_sorted_rows(result_df),
        map(
            build_expected_row,
            pq.read_table(data_dir / "documents.parquet").to_pylist(),
        ),
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("round_trip_pieces(") == 1
