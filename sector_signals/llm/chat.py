"""Chat formatting with round-trip validation: the rendered text must parse back to the original messages.

The grammar is ``conversation = turn*`` and ``turn = start role "\\n" text end "\\n"``, where neither role nor text
contains a control string. A turn is first rendered without escaping. If it fails to parse or parses to a different
message, the escape level is raised until the round trip succeeds. Text without conflicts therefore stays verbatim.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    forall,
    instr,
    length,
    lit,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from sector_signals.llm.columns import let, null_to_empty, prefix_scan, span
from sector_signals.scaling.ordering import with_row_number

_VERBATIM, _ESCAPE_CONTROLS, _ESCAPE_REFERENCES = range(3)
_NEWLINE = "\n"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other reserved strings that a tokenizer would treat as special tokens.

    A control string is escaped by replacing its first character with a numeric character reference, such as ``&#60;``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn at the lowest escape level that round-trips, raising an error if none does."""

        def render_at(level: Column) -> Column:
            escaped_role = self._escape(role, level, (*self.controls, _NEWLINE))
            escaped_text = self._escape(text, level, self.controls)
            return concat(
                lit(self.start),
                escaped_role,
                lit(_NEWLINE),
                escaped_text,
                lit(self.end + _NEWLINE),
            )

        def null_if_invalid(candidate: Column) -> Column:
            return when(
                _turns_to_messages(self.parse(candidate))
                == array(_message_struct(role, text)),
                candidate,
            )

        levels = sequence(lit(_VERBATIM), lit(_ESCAPE_REFERENCES))
        initial = lit(None).cast("string")
        result = aggregate(
            levels,
            initial,
            lambda acc, level: coalesce(acc, let(render_at(level), null_if_invalid)),
        )
        return coalesce(
            result,
            raise_error("The control strings of this template cannot be escaped."),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse each turn's ``role``, ``text``, and ``start`` and ``end`` text offsets. Return null if malformed."""

        def is_turn(segment: Column) -> Column:
            body = substr(segment, lit(len(self.start) + 1))
            has_control_string = reduce(
                operator.or_, [body.contains(control) for control in self.controls]
            )
            return (
                segment.startswith(self.start)
                & body.contains(_NEWLINE)
                & ~has_control_string
            )

        def parse_turn(segment: Column, turn_end: Column) -> Column:
            body = substr(segment, lit(len(self.start) + 1))
            end = turn_end - len(terminator)
            role = substring_index(body, _NEWLINE, 1)
            text = substr(body, instr(body, _NEWLINE) + 1)
            offsets = [(end - length(text)).alias("start"), end.alias("end")]
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(text).alias("text"),
                *offsets,
            )

        def parse_turns(segments: Column) -> Column:
            turns = F.slice(segments, 1, size(segments) - 1)
            ends = prefix_scan(
                transform(turns, lambda segment: length(segment) + len(terminator)),
                operator.add,
            )
            return when(
                (element_at(segments, -1) == "") & forall(turns, is_turn),
                zip_with(turns, ends, parse_turn),
            )

        terminator = self.end + _NEWLINE
        return let(
            split(
                formatted,
                "".join(f"\\x{{{ord(character):x}}}" for character in terminator),
            ),
            parse_turns,
        )

    def unescape(self, content: Column) -> Column:
        """Restore the original value of an escaped role or text."""
        for character in [
            *sorted({control[0] for control in self.controls}),
            _NEWLINE,
            "&",
        ]:
            content = replace(
                content, lit(_to_character_reference(character)), lit(character)
            )
        return content

    @staticmethod
    def _escape(content: Column, level: Column, controls: Sequence[str]) -> Column:
        references_escaped = replace(
            content, lit("&#"), lit(_to_character_reference("&") + "#")
        )
        escaped = when(level == _ESCAPE_CONTROLS, content).otherwise(references_escaped)
        for control in controls:
            escaped = replace(
                escaped,
                lit(control),
                lit(_to_character_reference(control[0]) + control[1:]),
            )
        return when(level == _VERBATIM, content).otherwise(escaped)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return the ``formatted`` text and ``loss_mask`` (the text spans of ``trained_roles``) for each ``conv_id``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text`` columns. Rows are ordered by turn, nulls last, with
    ties broken by role and text. Duplicate rows are kept, a null role or text is treated as empty, and null ids are
    grouped into one conversation.

    Turns are rendered and validated within their partitions; only concatenation needs a whole conversation in one row.
    If that row could be too large, set ``turns_per_part`` to get one row per zero-based ``part`` of that many turns.
    Turns are then numbered in parallel, so no task holds a whole conversation, regardless of its ``turn`` values.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    turn = col("turn")
    group_keys = ["conv_id"]
    if turns_per_part:
        turns_df = _assign_turn_parts(turns_df, turns_per_part)
        group_keys = ["conv_id", "part"]
    fields = [
        role.alias("role"),
        text.alias("text"),
        template.render(role, text).alias("rendered"),
    ]
    rendered_df = turns_df.select(
        *group_keys,
        struct(turn.isNull().alias("unnumbered"), turn, *fields).alias("entry"),
    )
    chats_df = rendered_df.groupBy(*group_keys).agg(
        sort_array(collect_list("entry")).alias("source")
    )
    chats_df = chats_df.withColumn("formatted", array_join("source.rendered", ""))

    def build_mask(parsed: Column) -> Column:
        trained_turns = F.filter(
            parsed, lambda entry: entry["role"].isin(*trained_roles)
        )
        mask = transform(
            trained_turns, lambda entry: span(entry["start"], entry["end"])
        )
        matches_source = _turns_to_messages(parsed) == _turns_to_messages(col("source"))
        return when(matches_source, mask).otherwise(
            raise_error("The turns of this template run into each other.")
        )

    return chats_df.select(
        *group_keys,
        "formatted",
        let(template.parse(col("formatted")), build_mask).alias("loss_mask"),
    )


def _assign_turn_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    # The struct makes the key null-safe, and the partition id lets duplicate rows spread across range partitions.
    keys = struct("conv_id").alias("chat"), spark_partition_id().alias("partition")
    keyed_df = df.select(
        *keys,
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    numbered_df = with_row_number(
        keyed_df,
        ["chat"],
        [col("turn").asc_nulls_last(), "role", "text", "partition"],
        "number",
    )
    return numbered_df.withColumn("part", floor((col("number") - 1) / turns_per_part))


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _message_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _turns_to_messages(turns: Column) -> Column:
    return transform(turns, lambda turn: _message_struct(turn["role"], turn["text"]))
