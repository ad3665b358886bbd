"""Activity codes, size classes and the prefix rules that map codes to sectors."""

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    lpad,
    substring,
    try_element_at,
    when,
)

from sector_signals.functions.literals import typed_literal, string_array_literal
from sector_signals.functions.text import strip
from sector_signals.settings import PrefixRule
from sector_signals.vocabulary import SIZE_CLASSES, SIZE_SPELLINGS

CODE_LENGTH = 7

_RULE_FIELDS = (
    "sector_id:string,rule_order:bigint,prefix:string,label:string,code:string"
)


def activity_code(code: Column | str) -> Column:
    """Zero-pad a code to seven characters. Releases that store it as a number drop the leading zero."""
    return lpad(code, CODE_LENGTH, "0")


def size_rank(size: Column | str) -> Column:
    """Map a raw registry size to its index in ``SIZE_CLASSES``. Unknown sizes default to the largest class."""
    ranks = {
        alias: rank
        for rank, name in enumerate(SIZE_CLASSES)
        for alias in SIZE_SPELLINGS[name]
    }
    matched_rank = try_element_at(
        typed_literal(ranks, "map<string,int>"), strip(lower(size))
    )
    return coalesce(matched_rank, lit(len(SIZE_CLASSES) - 1))


def size_name(rank: Column | str) -> Column:
    """Return the size class at index ``rank`` in ``SIZE_CLASSES``."""
    return get(string_array_literal(SIZE_CLASSES), rank)


def size_class(size: Column | str) -> Column:
    """Normalise a raw registry size to ME, EPP or DEMAIS."""
    return size_name(size_rank(size))


class PrefixLookup:
    """Maps activity codes to sectors and buckets during the scan, without a join.

    Every rule that matches a code also matches its ``stem``, the longest configured prefix of that
    code. The result for each stem is precomputed from the configuration, so rows can be aggregated
    by stem before being exploded by sector.
    """

    def __init__(self, rules: Sequence[PrefixRule]):
        self.rules = sorted(rules, key=lambda rule: (rule.sector_id, rule.rule_order))
        self.sector_ids = sorted({rule.sector_id for rule in rules})

    def stem(self, code: Column | str) -> Column:
        """Return the longest configured prefix of a seven-character code, or null if none matches."""
        candidates = []
        for length in sorted({len(rule.prefix) for rule in self.rules}, reverse=True):
            code_prefix = substring(code, 1, length)
            prefixes = sorted(
                {rule.prefix for rule in self.rules if len(rule.prefix) == length}
            )
            candidates.append(when(code_prefix.isin(prefixes), code_prefix))
        return coalesce(*candidates, lit(None).cast("string"))

    def sectors(self, stem: Column | str) -> Column:
        """Return the sorted sector ids for a stem; null for a null stem."""
        return self._resolve(
            stem, "string", lambda rules: sorted({rule.sector_id for rule in rules})
        )

    def buckets(self, stem: Column | str) -> Column:
        """Return each sector's first matching rule. Precedence follows rule order, not prefix length."""
        return self._resolve(
            stem,
            f"struct<{_RULE_FIELDS}>",
            lambda rules: [asdict(r) for r in _first_rule_per_sector(rules)],
        )

    def matches(self, stem: Column | str) -> Column:
        """Return all matching rules, flagged ``won`` (first in its sector) and ``shared`` (multiple sectors match)."""

        def annotate_rules(rules: list[PrefixRule]) -> list[dict]:
            first_matches = _first_rule_per_sector(rules)
            return [
                {
                    **asdict(rule),
                    "won": rule in first_matches,
                    "shared": len(first_matches) > 1,
                }
                for rule in rules
            ]

        return self._resolve(
            stem, f"struct<{_RULE_FIELDS},won:boolean,shared:boolean>", annotate_rules
        )

    def _resolve(
        self,
        stem: Column | str,
        element_type: str,
        transform: Callable[[list[PrefixRule]], list],
    ) -> Column:
        values_by_prefix = {
            prefix: transform(
                [rule for rule in self.rules if prefix.startswith(rule.prefix)]
            )
            for prefix in sorted({rule.prefix for rule in self.rules})
        }
        return try_element_at(
            typed_literal(values_by_prefix, f"map<string,array<{element_type}>>"), stem
        )


def _first_rule_per_sector(ordered_rules: list[PrefixRule]) -> list[PrefixRule]:
    first_by_sector: dict[str, PrefixRule] = {}
    for rule in ordered_rules:
        first_by_sector.setdefault(rule.sector_id, rule)
    return list(first_by_sector.values())
