"""Test secret rules against Python regexes, and incremental scanning across runs. All secrets are fake."""

import json
import re
from dataclasses import replace

from sector_signals.llm.secret_ledger import BASE_RULES, FORMAT_RULES, SecretLedger
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_same_rows, frame, collect_sorted_rows

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    None,
    "",
    f'😀 é Token = "{HEX}", PASSWD:{ACCESS} api_key=short apikey=longer',
    f"token: token: abcdefg {HEX[1:]} {ACCESS[:-1]} x{HEX}{HEX}G",
    "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY----- ftp://user:madeup@host.example",
    f"Bearer eyJmadeup000.eyJmadeup000.sig ghp_{'x' * 36}",
    generate_text(20_000, 1) + f" {HEX}" * 3000,
]


def reference_findings(text: str | None) -> list[dict]:
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(BASE_RULES + FORMAT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(matches)
    ]


def test_findings_match_reference_for_every_row(spark, tmp_path):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, TEXTS[2]), (3, TEXTS[4])]
    assert {
        finding["kind"] for text in TEXTS for finding in reference_findings(text)
    } >= {rule.kind for rule in FORMAT_RULES}
    findings_df = SecretLedger(spark, str(tmp_path)).findings(
        make_documents_df(spark, rows)
    )
    assert_same_rows(
        collect_sorted_rows(findings_df, "version.doc_id", "findings"),
        [(i, reference_findings(text)) for i, text in rows],
    )


def test_update_scans_only_new_blob_and_rule_version_pairs(
    spark, tmp_path, large_data_paths
):
    def make_history_df(*versions: tuple):
        return frame(spark, versions, "path string, revision int, text string")

    ledger_dir = str(tmp_path)
    initial_rows = [("a", 1, HEX), ("a", 2, "removed again"), ("b", 1, HEX)]
    assert (
        SecretLedger(spark, ledger_dir, BASE_RULES).update(
            make_history_df(*initial_rows)
        )
        == 2 * 3
    )
    extended_df = make_history_df(*initial_rows, ("c", 1, HEX), ("c", 2, HEX * 2))
    assert [
        SecretLedger(spark, ledger_dir, BASE_RULES).update(extended_df)
        for _ in range(2)
    ] == [3, 0]

    stricter_ledger = SecretLedger(
        spark, ledger_dir, [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=30)]
    )
    assert stricter_ledger.update(extended_df) == 3
    flagged_df = stricter_ledger.findings(extended_df).filter("size(findings) > 0")
    assert collect_sorted_rows(flagged_df, "version.path", "version.revision") == [
        ("c", 2)
    ]


def test_redact_merges_overlapping_spans_and_preserves_other_text(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            (1, f'﻿😀 token="{HEX}"﻿ and {ACCESS}'),
            (2, None),
            (3, "clean"),
            (3, "clean"),
        ],
    )
    redacted_df = SecretLedger(spark, str(tmp_path), BASE_RULES).redact(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, '﻿😀 #"﻿ and #'),
        (2, None),
        (3, "clean"),
        (3, "clean"),
    ]


def test_redact_removes_entire_private_key_and_preserves_surrounding_text(
    spark, tmp_path, large_data_paths
):
    # Synthetic test data: the body is not a real key.
    begin_marker, end_marker = (
        f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END")
    )
    body = "\n".join(["", *["bWFkZS91/CtrZXk+" * 4] * 3000, "bWFkZQ=="])
    headers = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    keys = [
        f"{begin_marker}{header}{body}{footer}"
        for header in ("", headers)
        for footer in (f"\n{end_marker}", "")
    ]
    expected = {
        f"Before\n{key}\nand after": "Before\n[SECRET]\nand after" for key in keys
    }
    expected |= {
        json.dumps([key, 1]).replace("/", "\\/"): '["[SECRET]", 1]' for key in keys
    }
    expected[f"It starts with {begin_marker} and goes on."] = (
        "It starts with [SECRET] and goes on."
    )
    docs_df = frame(spark, enumerate(expected), "doc_id int, text string").selectExpr(
        "*", "parse_json('{}') AS metadata"
    )
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs_df)
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            SecretLedger(spark, str(tmp_path)).findings(make_documents_df(spark, []))
        )
        == []
    )
