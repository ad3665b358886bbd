"""Market structure metrics for one snapshot: concentration, chains, regions and capital. Expects normalised inputs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from sector_signals.clock import Clock
from sector_signals.functions.literals import string_array_literal
from sector_signals.functions.numbers import sum_if
from sector_signals.functions.registry_codes import PrefixLookup, size_class
from sector_signals.functions.text import null_to_empty
from sector_signals.operators import registry
from sector_signals.operators.structure import FLOW_WINDOW_MONTHS
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import exact_percentiles, top_n_per_key
from sector_signals.sources.scratch import materialize

TOP_FIRM_COUNT = 4
TOP_CHAIN_COUNT = 20
CAPITAL_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
DRIFT_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_MARKET_KEY = ("sector_id", "code", "uf")


def market_concentration(
    establishments: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Compute the Herfindahl index and the top four firms' share, per bucket and state and for 'all' states.

    Both are derived from a histogram of firm sizes, which avoids ranking individual firms.
    """
    size_histogram = (
        _firm_sizes(establishments, prefixes)
        .groupBy(*_MARKET_KEY, "size")
        .agg(count("*").alias("firms"))
    )
    size, firm_count = col("size"), col("firms")
    larger_firm_count = (
        F.sum(firm_count).over(Window.partitionBy(*_MARKET_KEY).orderBy(size.desc()))
        - firm_count
    )
    firms_in_top_n = greatest(
        least(firm_count, TOP_FIRM_COUNT - larger_firm_count), lit(0)
    )
    active_count = F.sum(size * firm_count)
    return (
        size_histogram.withColumn("leading", firms_in_top_n)
        .groupBy(*_MARKET_KEY)
        .agg(
            active_count.alias("ativas"),
            F.sum(firm_count).alias("firms"),
            (F.sum(F.pow(size, 2) * firm_count) / F.pow(active_count, 2)).alias("hhi"),
            (F.sum(size * col("leading")) / active_count).alias("top4_share"),
        )
    )


def merger_overlap(
    mergers: DataFrame, establishments: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Return the overlapping markets of each company pair in a merger headline, with the effect on concentration.

    ``mergers`` has one row per ``seq`` and company mentioned. ``hhi_delta`` is the increase in the Herfindahl index.
    """
    headline_companies = mergers.groupBy("seq", "seen_ts").agg(
        collect_set("cnpj_basico").alias("named")
    )
    pairs = (
        headline_companies.withColumn("cnpj_a", explode("named"))
        .withColumn(
            "cnpj_b", explode(F.filter("named", lambda cnpj: cnpj > col("cnpj_a")))
        )
        .groupBy("cnpj_a", "cnpj_b")
        .agg(count("*").alias("headlines"), F.min("seen_ts").alias("first_seen"))
    )
    firm_sizes = Lookup(_firm_sizes(establishments, prefixes))
    market_totals = Lookup(
        firm_sizes.table.groupBy(*_MARKET_KEY).agg(F.sum("size").alias("ativas"))
    )
    firm_a_markets = firm_sizes.join(
        pairs, ["cnpj_a"], renamed={"cnpj_basico": "cnpj_a", "size": "ativas_a"}
    )
    shared_markets = firm_sizes.join(
        firm_a_markets,
        ["cnpj_b", *_MARKET_KEY],
        renamed={"cnpj_basico": "cnpj_b", "size": "ativas_b"},
    )
    share_a, share_b = (col(name) / col("ativas") for name in ("ativas_a", "ativas_b"))
    return market_totals.join(shared_markets, _MARKET_KEY).select(
        "cnpj_a",
        "cnpj_b",
        *_MARKET_KEY,
        "headlines",
        "first_seen",
        "ativas_a",
        "ativas_b",
        (share_a + share_b).alias("combined_share"),
        (2 * share_a * share_b).alias("hhi_delta"),
    )


def top_chains(
    establishments: DataFrame,
    companies: DataFrame,
    prefixes: PrefixLookup,
    clock: Clock,
    top_n: int = TOP_CHAIN_COUNT,
) -> DataFrame:
    """Return each sector's top companies by active establishments, with their state count and recent openings."""
    is_recently_opened = col("opened") >= clock.months_ago(FLOW_WINDOW_MONTHS)
    chains = materialize(
        registry.explode_sectors(
            _select_active_establishments(
                establishments,
                prefixes,
                "cnpj_basico",
                "uf",
                is_recently_opened.alias("recent"),
            ),
            prefixes,
        )
        .groupBy("sector_id", "cnpj_basico")
        .agg(
            count("*").alias("ativas"),
            count_distinct("uf").alias("states"),
            count_if("recent").alias("opened12m"),
        )
    )
    totals = chains.groupBy("sector_id").agg(F.sum("ativas").alias("total"))
    largest_chains = top_n_per_key(
        chains, ["sector_id"], [desc("ativas"), "cnpj_basico"], top_n
    )
    # Safe to broadcast: at most ``top_n`` rows per configured sector.
    top_companies = companies.join(
        broadcast(largest_chains.select("cnpj_basico")), "cnpj_basico", "left_semi"
    )
    company_names = top_companies.groupBy("cnpj_basico").agg(
        F.min("razao_social").alias("razao_social")
    )
    return (
        largest_chains.join(totals, "sector_id")
        .join(company_names, "cnpj_basico", "left")
        .withColumn("share", col("ativas") / col("total"))
        .select(
            "sector_id",
            "rank",
            "cnpj_basico",
            "razao_social",
            "ativas",
            "states",
            "opened12m",
            "share",
        )
    )


def regional_specialisation(
    establishments: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Compute the location quotient: a sector's share of a state's active establishments over its national share."""
    active_with_state = establishments.filter(
        registry.is_active() & col("uf").isNotNull()
    )
    counts = (
        registry.dedup_establishments(
            active_with_state, "uf", prefixes.stem("activity").alias("stem")
        )
        .groupBy("uf", "stem")
        .count()
    )
    in_sector = array_contains(prefixes.sectors("stem"), col("sector_id"))
    sector_window = Window.partitionBy("sector_id")
    national_share = F.sum("ativas").over(sector_window) / F.sum("state_ativas").over(
        sector_window
    )
    return (
        counts.withColumn(
            "sector_id", explode(string_array_literal(prefixes.sector_ids))
        )
        .groupBy("sector_id", "uf")
        .agg(
            sum_if(in_sector, "count").alias("ativas"),
            F.sum("count").alias("state_ativas"),
        )
        .withColumn(
            "location_quotient",
            try_divide(col("ativas") / col("state_ativas"), national_share),
        )
        .filter(col("location_quotient").isNotNull())
    )


def capital_percentiles(
    establishments: DataFrame, companies: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Compute exact percentiles of share capital per sector, counting each active company once."""
    active = registry.filter_by_prefix(
        establishments.filter(registry.is_active()), prefixes
    )
    sector_companies = (
        registry.explode_sectors(active, prefixes)
        .select("sector_id", "cnpj_basico")
        .distinct()
    )
    company_capital = companies.groupBy("cnpj_basico").agg(
        F.max("capital").alias("capital")
    )
    firms = materialize(
        sector_companies.join(company_capital, "cnpj_basico", "left").drop(
            "cnpj_basico"
        )
    )
    totals = firms.groupBy("sector_id").agg(
        count("*").alias("firms"),
        count("capital").alias("with_capital"),
        avg("capital").alias("mean"),
    )
    percentiles = exact_percentiles(
        firms, ["sector_id"], "capital", CAPITAL_PERCENTILES
    )
    return totals.join(percentiles.drop("values"), "sector_id", "left")


def capital_quantiles(companies: DataFrame) -> DataFrame:
    """Estimate capital quantiles per snapshot and size class, and for 'all' classes, using mergeable sketches."""
    quantiles = percentile_approx(
        "capital", list(DRIFT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(DRIFT_QUANTILES)
    ]
    return (
        companies.withColumn("size", explode(array(size_class("porte"), lit("all"))))
        .groupBy("data", "size")
        .agg(count("capital").alias("n"), *quantile_columns)
        .filter(col("n") > 0)
    )


def _firm_sizes(establishments: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Count each firm's active establishments as ``size``, per bucket and state and for 'all' states."""
    return (
        registry.bucket_by_prefix(
            _select_active_establishments(
                establishments, prefixes, "cnpj_basico", "uf"
            ),
            prefixes,
        )
        .withColumn("uf", explode(array(null_to_empty("uf"), lit("all"))))
        .groupBy(*_MARKET_KEY, "cnpj_basico")
        .agg(count("*").alias("size"))
    )


def _select_active_establishments(
    establishments: DataFrame, prefixes: PrefixLookup, *columns: Column | str
) -> DataFrame:
    active = registry.filter_by_prefix(
        establishments.filter(registry.is_active()), prefixes
    )
    return registry.dedup_establishments(active, "stem", *columns)
