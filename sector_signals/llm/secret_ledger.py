"""Incremental secret scanning that never scans the same content twice with the same rule.

Every file version is content-addressed by the SHA-256 of its text (``blob``). A persistent ledger records which rule
versions have scanned each blob and what they found. Each run scans only the new (blob, rule) pairs and joins the
ledger's findings back to every path that contains the blob.
"""

import hashlib
import json
import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from sector_signals.llm.columns import (
    extract_span_texts,
    complement_spans,
    let,
    merge_spans,
    null_to_empty,
    prefix_scan,
)
from sector_signals.llm.documents import attributes_hash
from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import materialize, scratch_scope
from sector_signals.sources.stored_table import StoredTable

LEDGER_SCHEMA = "blob binary, rule_versions array<string>, findings array<struct<start:int,end:int,rule_version:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on a Java regex.

    Reports the leftmost, non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.
    The pattern must not match the empty string. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that changing a rule invalidates its earlier findings."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def findings(self, text: Column) -> Column:
        """Return the finding spans of a text known to match. Offsets are cumulative sums of match and gap lengths."""

        def get_lengths(parts: Column) -> Column:
            return transform(parts, lambda part: F.length(part))

        def compute_spans(match_lengths: Column) -> Column:
            gap_lengths = F.slice(
                get_lengths(split(text, self.pattern)), 1, size(match_lengths)
            )
            return zip_with(
                prefix_scan(
                    zip_with(gap_lengths, match_lengths, lambda a, b: a + b),
                    operator.add,
                ),
                match_lengths,
                build_finding,
            )

        def build_finding(end: Column, length: Column) -> Column:
            return struct(
                (end - length).alias("start"),
                end.alias("end"),
                lit(self.version).alias("rule_version"),
            )

        spans = let(
            get_lengths(regexp_extract_all(text, lit(self.pattern), 0)), compute_spans
        )
        group_lengths = get_lengths(
            regexp_extract_all(text, lit(self.pattern), self.group)
        )
        return let(
            group_lengths,
            lambda lengths: F.filter(spans, lambda _, i: lengths[i] >= self.min_length),
        )


# Values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match a key through its END line, regardless of quoting. For a truncated key, match only its headers and base64 lines.
_BREAKS = r"(?:\s|\\++[rn])*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]+-----"
    rf"""|(?:{_BREAKS}(?:(?:Proc-Type|DEK-Info): [\w,-]++|{_BASE64}{{20,}}+))++"""
    rf"""(?:{_BREAKS}{_BASE64}++(?![^\r\n\\"']))?)?"""
)

# Documented formats of private keys, JWTs and bearer tokens, credentials in URLs, and API keys of common services.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule(
        "service_key", r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}"
    ),
)


class SecretLedger:
    """Scan ledger stored at ``folder``, using the current ``rules``. It stores hashes and offsets, never secrets.

    Its methods take ``file_versions``: rows with a ``text`` column and any columns that identify its location, such as
    a path and a revision. Null text is treated as empty, very long text is scanned in full, and each duplicate row
    gets its own copy of the findings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ):
        self._table = StoredTable(spark, folder, LEDGER_SCHEMA)
        self._rules = list(dict.fromkeys(rules))
        self._versions = array(*[lit(rule.version) for rule in self._rules])

    def update(self, file_versions: DataFrame) -> int:
        """Scan new (blob, rule) pairs, append the results atomically, and return the number of pairs scanned."""
        hashed = file_versions.select(
            _blob_hash().alias("blob"),
            attributes_hash(file_versions).alias("place"),
            "text",
        )
        with scratch_scope():
            unscanned = materialize(self._unseen(hashed))
            num_pairs = unscanned.agg(F.sum(size("rule_versions"))).first()[0] or 0
            if num_pairs:
                # Including ``place`` in the join key avoids skew on a hot blob and matches only one of its copies.
                texts = hashed.join(unscanned, ["blob", "place"])
                scanned = texts.select(
                    "blob", "rule_versions", self._scan(col("text")).alias("findings")
                )
                self._table.append(scanned.dropDuplicates(["blob"]))
        return num_pairs

    def findings(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return each input row as a ``version`` struct, with its ``blob`` and ``findings``.

        Each finding has a ``kind`` and code point offsets ``start`` and ``end``. They are sorted by start, then rule.
        """
        self.update(file_versions)
        rule_index = array_position(self._versions, col("rule_version")).cast("int")
        kinds = array(*[lit(rule.kind) for rule in self._rules])
        sorted_findings = sort_array(
            collect_list(struct("start", rule_index.alias("rule"), "end"))
        )

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding["rule"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        current_findings = (
            self._table.read().select("blob", inline("findings")).filter(rule_index > 0)
        )
        findings_by_blob = Lookup(
            current_findings.groupBy("blob").agg(
                transform(sorted_findings, resolve_kind).alias("findings")
            )
        )
        hashed = file_versions.select(
            struct("*").alias("version"), _blob_hash().alias("blob")
        )
        joined = findings_by_blob.join(hashed, ["blob"], "left", stored=True)
        return joined.select(
            "version", "blob", coalesce("findings", array()).alias("findings")
        )

    def redact(self, file_versions: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each merged span of findings with ``mask``, preserving all rows, columns and other text."""
        text = col("version.text")
        clean_spans = let(
            merge_spans(col("findings")),
            lambda spans: complement_spans(spans, F.length(text)),
        )
        redacted = when(
            size("findings") > 0,
            array_join(extract_span_texts(text, clean_spans), mask),
        ).otherwise(text)
        return (
            self.findings(file_versions)
            .select(col("version").withField("text", redacted).alias("row"))
            .select("row.*")
        )

    def _unseen(self, hashed: DataFrame) -> DataFrame:
        """Return each blob that needs scanning, with its pending ``rule_versions`` and one location (``place``)."""
        scanned = (
            self._table.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        pending_rules = array_except(self._versions, coalesce("seen", array()))
        blobs = (
            hashed.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned, "blob", "left")
        )
        return blobs.select(
            "blob", "place", pending_rules.alias("rule_versions")
        ).filter(size("rule_versions") > 0)

    def _scan(self, text: Column) -> Column:
        def apply_if_pending(rule: SecretRule) -> Column:
            should_apply = array_contains("rule_versions", rule.version) & text.rlike(
                rule.pattern
            )
            return when(should_apply, rule.findings(text)).otherwise(array())

        return concat(*map(apply_if_pending, self._rules))


def _blob_hash() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))
