"""Company and deal metrics derived from labels. Inputs are relevant labelled articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    nullif,
    sha2,
    size,
    struct,
    to_json,
    unix_date,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import month_start
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.money import parse_amount, parse_currency
from sector_signals.functions.text import normalize_names
from sector_signals.operators.momentum import window_sums, with_momentum
from sector_signals.scaling.cooccurrence import count_distinct_partners
from sector_signals.scaling.graphs import connected_components
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import exact_percentiles, with_row_number
from sector_signals.sources.scratch import materialize
from sector_signals.vocabulary import DEAL_TYPES


def company_momentum(articles: DataFrame, clock: Clock) -> DataFrame:
    """Compute each mentioned company's momentum, source count and latest event, and rank it within its sector."""
    latest_event = F.min(struct(-unix_date("date"), "fingerprint", "tipo"))
    companies = (
        articles.withColumn("company", explode(normalize_names("empresas")))
        .groupBy("sector_id", "company")
        .agg(
            count("*").alias("articles"),
            count_distinct(nullif("source", lit(""))).alias("sources"),
            *window_sums(clock, lit(1)),
            F.max("date").alias("last_date"),
            latest_event["tipo"].alias("last_tipo"),
        )
    )
    ranked = with_row_number(
        companies, ["sector_id"], [desc("count30"), desc("articles"), "company"], "rank"
    )
    counts = ["articles", "sources", "count30"]
    scores = ["avg90", "momentum", "trend"]
    return with_momentum(ranked).select(
        "sector_id", "company", *counts, *scores, "last_date", "last_tipo", "rank"
    )


def deal_values(articles: DataFrame) -> DataFrame:
    """Return the articles that state a value, adding ``currency`` and ``amount`` (both null if parsing fails)."""
    with_value = articles.filter(col("valor") != "").select(
        "sector_id", "fingerprint", "date", "tipo", "valor"
    )
    return with_value.withColumns(
        {"currency": parse_currency("valor"), "amount": parse_amount("valor")}
    )


def deal_flow(articles: DataFrame) -> DataFrame:
    """Aggregate deal counts and BRL values per sector, type and month.

    Articles with the same type and set of companies count as one deal, dated by the earliest article.
    """
    amount_brl = when(parse_currency("valor") == "BRL", parse_amount("valor"))
    deals = materialize(
        articles.filter(col("tipo").isin(*DEAL_TYPES))
        .withColumn("parties", evaluate_once(normalize_names("empresas")))
        .filter(size("parties") > 0)
        .groupBy("sector_id", "tipo", "parties")
        .agg(
            month_start(F.min("date")).alias("month"), F.max(amount_brl).alias("value")
        )
        .drop("parties")
    )
    keys = ["sector_id", "tipo", "month"]
    totals = deals.groupBy(*keys).agg(
        count("*").alias("deals"),
        count("value").alias("valued_deals"),
        F.sum("value").alias("total_brl"),
        F.max("value").alias("largest_brl"),
    )
    medians = exact_percentiles(deals, keys, "value", {"median_brl": 0.5})
    metric_cols = ["deals", "valued_deals", "total_brl", "median_brl", "largest_brl"]
    return totals.join(medians, keys, "left").select(*keys, *metric_cols)


def extract_deal_values(relevant_labels: DataFrame) -> DataFrame:
    """Return each company that co-occurs with another in M&A news, with its network (connected component).

    A network is named after the company that sorts first; its ``hub`` is the company with the most partners.
    """
    mergers = relevant_labels.filter(col("tipo") == "M&A").select(
        evaluate_once(normalize_names("empresas")).alias("parties")
    )
    memberships = materialize(
        mergers.filter(size("parties") > 1)
        .distinct()
        .select(
            "parties",
            sha2(to_json("parties"), 256).alias("group"),
            size("parties").alias("width"),
            get("parties", 0).alias("first_party"),
        )
        .select("group", "width", "first_party", explode("parties").alias("member"))
    )
    # Linking each party to the first one gives the same connected components as linking every pair.
    networks = connected_components(
        memberships.select(col("first_party").alias("a"), col("member").alias("b"))
    )
    partners = count_distinct_partners(memberships.drop("first_party"))
    companies = materialize(
        partners.toDF("company", "partners").join(
            networks.toDF("company", "component"), "company"
        )
    )
    summaries = companies.groupBy("component").agg(
        F.min("company").alias("network"),
        count("*").alias("network_size"),
        F.min(struct(-col("partners"), "company"))["company"].alias("hub"),
    )
    return (
        Lookup(summaries).join(companies, ["component"], stored=True).drop("component")
    )
