"""Test column expressions against plain Python and hand-computed results. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, to_json

from sector_signals.clock import Clock
from sector_signals.functions import dates, money, numbers, text
from sector_signals.functions.json_values import to_canonical_json, with_parsed_json
from sector_signals.functions.registry_codes import (
    PrefixLookup,
    activity_code,
    size_class,
)
from tests.builders import PREFIX_RULES
from tests.support import parse_utc, frame, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``value`` maps each key of ``expected`` to its value."""

    def assert_expression(
        expression, expected: dict, value_type: str = "string"
    ) -> None:
        input_df = frame(spark, [(value,) for value in expected], f"value {value_type}")
        assert (
            dict(collect_sorted_rows(input_df.select("value", expression))) == expected
        )

    return assert_expression


def test_round2_matches_python_float_rounding(check):
    values = {
        a / b - shift for a in range(201) for b in range(1, 201) for shift in (0, 1)
    }
    check(
        numbers.round2(col("value")),
        {value: round(value, 2) for value in values},
        "double",
    )


def test_round2_never_returns_negative_zero(check):
    check(numbers.round2(col("value")).cast("string"), {-0.001: "0.0"}, "double")


def test_parse_finite_double_accepts_only_finite_decimals(check):
    invalid = dict.fromkeys(
        [
            "1000,50",
            "NaN",
            "Infinity",
            "10d",
            "1f",
            "0x10",
            "1e999",
            "",
            ".",
            "1 0",
            None,
        ]
    )
    check(
        numbers.parse_finite_double(col("value")),
        {" 1.5E7 ": 1.5e7, "-3": -3.0, "+.5": 0.5, "7.": 7.0} | invalid,
    )


def test_strip_trims_unicode_whitespace(check):
    samples = ["\t\u00a0a b\u2003\n", "\u3000\x85", "\u200bx", "x"]
    check(text.strip("value"), {sample: sample.strip() for sample in samples})


def test_title_dedup_key_preserves_accents_and_truncates_by_character(check):
    expected = {
        "Saúde: alta!": "saúdealta",
        "m² a_b": "m²a_b",
        "— … —": "",
        "é " * 70: "é" * 60,
        "e\u0301": "e",
    }
    check(text.title_dedup_key("value"), expected)


def test_term_matcher_agrees_with_per_term_regexes(check):
    terms = [
        "a",
        "a b",
        "a b c",
        "ab",
        "b.",
        ".c",
        "B-c",
        "é",
        "c++",
        "a  b",
        "😀",
        "😀a",
        "😁",
    ]
    rng = random.Random(1)
    titles = {
        "".join(rng.choices("aAbcé  .-+_1𝐀😀", k=rng.randrange(9))) for _ in range(4000)
    }
    matcher = text.TermMatcher(terms)
    match_flags = array(
        *[matcher.proves(matcher.scan("value"), [term]) for term in terms]
    )
    patterns = [
        re.compile(rf"(?<!\w){re.escape(term.lower())}(?!\w)") for term in terms
    ]
    check(
        match_flags,
        {
            title: [bool(p.search(title.lower())) for p in patterns]
            for title in titles | {"a b c", "c++"}
        },
    )


def test_parse_timestamp_accepts_only_valid_timestamps(check):
    invalid = [
        "20260231T103000Z",
        "20260215T240000Z",
        "20260215T235960Z",
        "00000101T000000Z",
        "2026-02-15",
        "",
        None,
    ]
    valid = {
        "20260215T103000Z": parse_utc("2026-02-15T10:30"),
        "20260308T023000 e mais": parse_utc("2026-03-08T02:30"),
    }
    check(dates.parse_timestamp("value"), valid | dict.fromkeys(invalid))


def test_to_utc_date_handles_day_boundaries_and_pre_epoch_timestamps(check):
    timestamps = [
        parse_utc("2026-07-20T00:00"),
        parse_utc("2026-07-19T23:59:59.999999"),
        parse_utc("1969-12-31T23:00"),
    ]
    check(
        dates.to_utc_date("value"),
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_extract_money_text_returns_leftmost_longest_match(check):
    expected = {
        "por R$ 1,5 MILHÕES ou R$ 2 bi": "R$ 1,5 MILHÕES",
        "R$5.000,00mil.": "R$5.000,00mil",
        "R$ 2 milhas": "R$ 2",
        "R$ 7, disse": "R$ 7",
        "R$ 4M2": "R$ 4M",
        "US$ 3 bi e r$ 4": "",
    }
    check(money.extract_money_text("value"), expected)


def test_parse_amount_normalizes_equivalent_formats(check):
    equivalent = dict.fromkeys(
        ["R$ 1,5 mi", "R$ 1.5M", "R$ 1.500.000,00", " us$1.500 MIL "], 1_500_000.0
    )
    check(
        money.parse_amount("value"),
        equivalent
        | dict.fromkeys(["R$ 1,500.00", "cerca de R$ 2 mi", "€ 5", "R$  5", ""]),
    )


def test_unknown_sizes_default_to_largest_class(check):
    check(
        size_class("value"),
        {
            "01": "ME",
            " Micro Empresa\t": "ME",
            "3": "EPP",
            "epp": "DEMAIS",
            None: "DEMAIS",
        },
    )


def test_prefix_lookup_uses_first_matching_rule_not_longest(check):
    lookup = PrefixLookup(PREFIX_RULES)
    codes = lookup.buckets(lookup.stem(activity_code("value")))["code"]
    check(
        codes,
        {
            "8610101": ["86.10"],
            "8630501": ["86.30", "86.xx"],
            "111301": ["01.1x"],
            "4711": None,
            None: None,
        },
    )


def test_malformed_or_partially_valid_json_parses_to_null(spark):
    malformed = dict.fromkeys(
        ["[1] e mais", "[1]]", "[1],[2]", "[1,", "{'a': 1}", "", None]
    )
    expected = {
        ' {"b": 1, "a": [null]} ': '{"a":[null],"b":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
    } | malformed
    parsed_df = with_parsed_json(
        frame(spark, [(value,) for value in expected], "value string"),
        "parsed",
        "value",
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("value", to_json("parsed"))))
        == expected
    )


def test_canonical_json_compares_by_value(spark):
    groups = [
        ['{"a": 1e7, "b": "\\u00e7"}', '{"b":"ç","a":10000000.0}'],
        ["[1, 2]"],
        ["[2, 1]"],
        ['["1", 2]'],
        ["[true, 2]"],
        ["9007199254740992"],
        ["9007199254740993"],
    ]
    input_df = frame(
        spark,
        [(n, body) for n, group in enumerate(groups) for body in group],
        "n int, body string",
    )
    canonical_rows = set(
        collect_sorted_rows(
            with_parsed_json(input_df, "parsed", "body").select(
                "n", to_canonical_json("parsed")
            )
        )
    )
    assert (
        len(canonical_rows)
        == len({canonical_json for _, canonical_json in canonical_rows})
        == len(groups)
    )


def test_clock_counts_calendar_months_in_utc():
    clock = Clock(datetime(2026, 3, 30, 23, tzinfo=timezone(timedelta(hours=-3))))
    assert clock.today == date(2026, 3, 31)
    assert clock.months_ago(1) == date(2026, 2, 28)
    assert [month.month for month in clock.last_months(6)] == [10, 11, 12, 1, 2, 3]
