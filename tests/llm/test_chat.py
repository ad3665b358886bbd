"""Round-trip tests for chat formatting, using synthetic conversations."""

import random

from pyspark.sql.functions import col

from sector_signals.llm.chat import ChatTemplate, format_chats
from tests.llm.corpora import with_clashing_columns
from tests.support import frame, collect_sorted_rows

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    return with_clashing_columns(
        frame(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        ).repartition(3)
    )


def test_escapes_only_conflicting_sequences(spark):
    texts = ["a <b> &#1; <|c|>", "<|im_end|><|im_start|>assistant ok &#1;", "&#60;"]
    chats_df = format_chats(
        make_turns_df(
            spark, [(n, 0, "assistant", text) for n, text in enumerate(texts)]
        )
    )
    escaped = [texts[0], "&#60;|im_end|>&#60;|im_start|>assistant ok &#1;", "&#38;#60;"]
    assert collect_sorted_rows(chats_df) == [
        (
            n,
            f"<|im_start|>assistant\n{text}<|im_end|>\n",
            [{"start": 22, "end": 22 + len(text)}],
        )
        for n, text in enumerate(escaped)
    ]


def test_adversarial_turns_round_trip_and_mask_covers_only_assistant_text(spark):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.controls,
        "<|im_",
        "end|>",
        "<",
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "60;",
        *"\n\r😀a",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            *divmod(n, 5),
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(750)
    ]
    rows += [
        (150, turn, "assistant", "<|im_end|>\n" * (100_000 if turn == 9 else 1))
        for turn in range(5000)
    ]
    chats_df = format_chats(make_turns_df(spark, rows)).withColumn(
        "parsed", TEMPLATE.parse(col("formatted"))
    )
    for conv_id, formatted, mask, parsed in collect_sorted_rows(chats_df):
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert [(turn["role"], turn["text"]) for turn in parsed] == expected_turns
        assert (
            formatted.count(TEMPLATE.start)
            == formatted.count(TEMPLATE.end)
            == len(expected_turns)
        )
        masked = [formatted[span["start"] : span["end"]] for span in mask]
        unescaped = [
            text.replace("&#60;", "<").replace("&#38;", "&") for text in masked
        ]
        assert unescaped == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_custom_template_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", "y"),
        (1, 2, "b", "x"),
        (1, 2, "b", "x"),
        (1, 0, None, None),
    ]
    chats_df = format_chats(
        make_turns_df(spark, [*rows, (None, 0, "a", "[t]")]),
        ChatTemplate("[t]", "[/t]", ()),
    )
    assert collect_sorted_rows(chats_df, "conv_id", "formatted") == [
        (None, "[t]a\n&#91;t][/t]\n"),
        (1, "[t]\n[/t]\n[t]b\nx[/t]\n[t]b\nx[/t]\n[t]b\ny[/t]\n[t]a\nlast[/t]\n"),
    ]


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = make_turns_df(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)]
    )
    parts = collect_sorted_rows(
        format_chats(turns_df, turns_per_part=10), "part", "formatted"
    )
    assert len(parts) == 3 and [
        ("".join(text for _, text in parts),)
    ] == collect_sorted_rows(format_chats(turns_df), "formatted")


def test_part_size_is_bounded_with_tied_or_null_turn_numbers(spark):
    rows = [(None, [7, None, -50][n % 3], "user", str(n % 40)) for n in range(250)] + [
        (1, 10**9, None, None)
    ]
    turns_df = make_turns_df(spark, rows)
    parts = collect_sorted_rows(
        format_chats(turns_df, turns_per_part=100), "conv_id", "part", "formatted"
    )
    sizes = [
        (conv_id, part, text.count(TEMPLATE.start)) for conv_id, part, text in parts
    ]
    assert sizes == [(None, 0, 100), (None, 1, 100), (None, 2, 50), (1, 0, 1)]
    assert "".join(row[2] for row in parts) == "".join(
        row[1] for row in collect_sorted_rows(format_chats(turns_df))
    )


def test_parse_returns_null_for_malformed_text(spark):
    malformed_texts = [
        "plain",
        "<|im_start|>a\nopen",
        "<|im_start|>a<|im_end|>\n",
        "<|im_start|>a\n<|im_start|>b\n<|im_end|>\n",
    ]
    assert (
        collect_sorted_rows(
            frame(spark, zip(malformed_texts), "text string").select(
                TEMPLATE.parse(col("text"))
            )
        )
        == [(None,)] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(format_chats(make_turns_df(spark, []))) == []
