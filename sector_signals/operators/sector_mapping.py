"""Diagnostics for choosing sectors and their activity codes, computed from one normalised snapshot."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    length,
    split,
    substring,
    transform,
    trim,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.literals import (
    typed_literal,
    single_row_df,
    build_sector_spine,
)
from sector_signals.functions.numbers import sum_if
from sector_signals.functions.registry_codes import (
    CODE_LENGTH,
    PrefixLookup,
    activity_code,
)
from sector_signals.operators import registry
from sector_signals.operators.structure import (
    demography_count_aggs,
    demography_sum_aggs,
)
from sector_signals.sources.scratch import materialize

# Activity code prefix length for each hierarchy level: whole economy, division, group, class and subclass.
CODE_LEVELS = (0, 2, 3, 4, 7)
UNKNOWN_CODE = "?" * CODE_LENGTH


def activity_code_suggestions(
    mentions: DataFrame, establishments: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Return the activity codes of active firms mentioned in each sector's news, flagging those its rules cover.

    A code that is not ``mapped`` and has a high ``lift`` over its share among all firms is a candidate for a new rule.
    """
    active = establishments.filter(registry.is_active())
    firm_codes = materialize(
        active.select("cnpj_basico", col("activity").alias("code")).distinct()
    )
    mentioned_firms = materialize(
        mentions.select("sector_id", "cnpj_basico")
        .distinct()
        .join(firm_codes, "cnpj_basico")
    )
    sector_firm_counts = mentioned_firms.groupBy("sector_id").agg(
        count_distinct("cnpj_basico").alias("sector_firms")
    )
    share = col("news_firms") / col("sector_firms")
    overall_share = (
        col("all_firms") / firm_codes.select(count_distinct("cnpj_basico")).scalar()
    )
    is_mapped = array_contains(
        prefixes.sectors(prefixes.stem("code")), col("sector_id")
    ).eqNullSafe(True)
    return (
        mentioned_firms.groupBy("sector_id", "code")
        .agg(count("*").alias("news_firms"))
        .join(firm_codes.groupBy("code").agg(count("*").alias("all_firms")), "code")
        .join(sector_firm_counts, "sector_id")
        .withColumns(
            {"share": share, "lift": share / overall_share, "mapped": is_mapped}
        )
        .drop("sector_firms")
    )


def activity_rollup(establishments: DataFrame, clock: Clock) -> DataFrame:
    """Roll up business demography and exact active firm counts to every level of the activity code hierarchy."""
    code = when(col("activity").rlike(r"\A[0-9]+\z"), col("activity")).otherwise(
        UNKNOWN_CODE
    )
    deduped = registry.dedup_establishments(
        establishments,
        "cnpj_basico",
        code.alias("code"),
        "status",
        "opened",
        "status_since",
    )
    return (
        deduped.groupBy("cnpj_basico", "code")
        .agg(*demography_count_aggs(clock))
        .withColumn(
            "prefix",
            explode(array(*[substring("code", 1, level) for level in CODE_LEVELS])),
        )
        .groupBy("cnpj_basico", "prefix")
        .agg(*demography_sum_aggs())
        .groupBy("prefix")
        .agg(*demography_sum_aggs(), count_if(col("ativas") > 0).alias("active_firms"))
        .select(
            length("prefix").alias("level"),
            "prefix",
            "ativas",
            "active_firms",
            "aberturas",
            "baixas",
        )
    )


def secondary_activity_reach(
    establishments: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Count the active establishments and firms that match each sector only through a secondary activity code."""

    def lookup_sectors(code: Column) -> Column:
        return coalesce(prefixes.sectors(prefixes.stem(code)), array())

    secondary_codes = array_remove(
        transform(split("cnae_fiscal_secundaria", ","), lambda code: trim(code)), ""
    )
    secondary_sectors = flatten(
        transform(transform(secondary_codes, activity_code), lookup_sectors)
    )
    main_sectors = lookup_sectors(col("activity"))
    sector_matches = (
        establishments.filter(registry.is_active())
        .withColumn("main", main_sectors)
        .withColumn(
            "sector_id",
            explode(array_union("main", coalesce(secondary_sectors, array()))),
        )
    )
    is_main = array_contains("main", col("sector_id"))
    totals = (
        registry.dedup_establishments(
            sector_matches, "sector_id", "cnpj_basico", is_main.alias("is_main")
        )
        .groupBy("sector_id", "cnpj_basico")
        .agg(
            count_if("is_main").alias("main"),
            count_if(~col("is_main")).alias("secondary_only"),
        )
        .groupBy("sector_id")
        .agg(
            F.sum("main").alias("main"),
            F.sum("secondary_only").alias("secondary_only"),
            count_if(col("main") == 0).alias("new_firms"),
        )
    )
    return (
        build_sector_spine(totals.sparkSession, prefixes.sector_ids)
        .join(totals, "sector_id", "left")
        .fillna(0)
    )


def prefix_rule_audit(establishments: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Count the establishments that each prefix rule matches, takes precedence for, and shares with another sector."""
    stem_counts = (
        registry.dedup_establishments(
            registry.filter_by_prefix(establishments, prefixes), "stem"
        )
        .groupBy("stem")
        .count()
    )
    totals = (
        stem_counts.select("count", inline(prefixes.matches("stem")))
        .groupBy("sector_id", "rule_order")
        .agg(
            F.sum("count").alias("matched"),
            sum_if(col("won"), "count").alias("won"),
            sum_if(col("shared"), "count").alias("shared"),
        )
    )
    rules_schema = "array<struct<sector_id:string,rule_order:bigint,prefix:string>>"
    rules = single_row_df(totals.sparkSession).select(
        inline(typed_literal([asdict(rule) for rule in prefixes.rules], rules_schema))
    )
    rule_status = (
        when(col("matched") == 0, "unused")
        .when(col("won") == 0, "shadowed")
        .when(col("won") < col("matched"), "partial")
        .otherwise("ok")
    )
    return (
        rules.join(totals, ["sector_id", "rule_order"], "left")
        .fillna(0)
        .withColumn("verdict", rule_status)
    )
