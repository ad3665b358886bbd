"""Built-in labellers. Both are closures over plain values, so executors do not need this package installed."""

import json
import re
from collections.abc import Callable, Sequence

from sector_signals.operators.batches import Labeller
from sector_signals.settings import EventRule
from sector_signals.vocabulary import DEFAULT_EVENT_TYPE, EVENT_TYPES

INSTRUCTIONS = f"""\
The numbered lines are Brazilian headlines that an investor is screening. Reply with a bare JSON array that
has one object per line, in the same order, with these keys:
- "relevante": true for news about a business or its market, false for opinion and general interest
- "tipo": exactly one of {", ".join(EVENT_TYPES)}
- "empresas": the companies named, as a list of strings
- "valor": the deal value as the headline states it, or ""
"""


def make_chat_labeller(
    complete: Callable[[str, str], str], instructions: str = INSTRUCTIONS
) -> Labeller:
    """Create a labeller that calls a hosted language model via ``complete(instructions, prompt)``."""

    def label_batch(titles: list[str]) -> str:
        return complete(
            instructions,
            "\n".join(
                f"{number}. {title}" for number, title in enumerate(titles, start=1)
            ),
        )

    return label_batch


def make_keyword_labeller(
    rules: Sequence[EventRule], max_title_length: int = 300, lenient: bool = False
) -> Labeller:
    """Create an offline, rule-based labeller that rejects oversized input as a hosted service would.

    An oversized title fails the whole batch. With ``lenient``, that title gets a null label instead.
    """
    patterns = [
        (
            re.compile(rf"(?<!\w){re.escape(rule.term.lower())}(?!\w)"),
            {"relevante": rule.relevante, "tipo": rule.tipo},
        )
        for rule in sorted(rules, key=lambda rule: rule.rule_order)
    ]
    default_label = {"relevante": True, "tipo": DEFAULT_EVENT_TYPE}

    def label_title(title: str) -> dict | None:
        matching_labels = (
            label for pattern, label in patterns if pattern.search(title.lower())
        )
        return (
            next(matching_labels, default_label)
            if len(title) <= max_title_length
            else None
        )

    def label_batch(titles: list[str]) -> str:
        if not lenient and max(map(len, titles)) > max_title_length:
            raise ValueError(f"A title is longer than {max_title_length} characters.")
        return json.dumps([label_title(title) for title in titles], ensure_ascii=False)

    return label_batch
