"""Label articles using keyword rules and the company name dictionary, without a hosted model."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, get, sort_array, try_element_at

from sector_signals.functions.literals import typed_literal, string_array_literal
from sector_signals.functions.money import extract_money_text
from sector_signals.functions.text import TermMatcher
from sector_signals.operators.labels import with_default_labels
from sector_signals.operators.mentions import find_company_names
from sector_signals.settings import EventRule


def first_matching_rule(title: Column | str, rules: Sequence[EventRule]) -> Column:
    """Return the lowest-order rule whose term occurs anywhere in the title as a struct, or null if none matches."""
    matcher = TermMatcher(rule.term for rule in rules)
    rule_by_match: dict[str, dict] = {}
    for rule in sorted(rules, key=lambda rule: rule.rule_order):
        for match_key in matcher.evidence([rule.term]):
            rule_by_match.setdefault(match_key, asdict(rule))
    # array_intersect preserves the order of its first argument, which lists matches from highest to lowest priority.
    best_match = get(
        array_intersect(string_array_literal(rule_by_match), matcher.scan(title)), 0
    )
    rule_schema = "struct<rule_order:bigint,term:string,tipo:string,relevante:boolean>"
    return try_element_at(
        typed_literal(rule_by_match, f"map<string,{rule_schema}>"), best_match
    )


def with_rule_events(headlines: DataFrame, rules: Sequence[EventRule]) -> DataFrame:
    """Add ``rule_order``, ``relevante`` and ``tipo``. Titles that match no rule get the default label."""
    labelled = headlines.withColumn("_rule", first_matching_rule("title", rules))
    return with_default_labels(
        labelled.select(
            *headlines.columns, "_rule.rule_order", "_rule.relevante", "_rule.tipo"
        )
    )


def with_deal_details(articles: DataFrame, company_names: DataFrame) -> DataFrame:
    """Add the mentioned companies (``empresas``) and the stated deal value (``valor``). Reads ``articles`` twice."""
    mentions = find_company_names(articles.select("seq", "title"), company_names)
    companies = mentions.select("seq", sort_array("names.name").alias("empresas"))
    return with_default_labels(articles.join(companies, "seq", "left")).withColumn(
        "valor", extract_money_text("title")
    )


def classify_by_rules(
    articles: DataFrame, rules: Sequence[EventRule], company_names: DataFrame
) -> DataFrame:
    """Add the same four label columns as the model, using only rules. Reads ``articles`` twice."""
    return with_rule_events(with_deal_details(articles, company_names), rules)
