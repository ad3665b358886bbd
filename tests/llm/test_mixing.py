"""Test splitting tree quotas and sampling distributions, and the word counts sampled by a corpus mix."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, repeat, when

from sector_signals.llm.mixing import CorpusMix, MixSettings
from sector_signals.llm.queries import build_weighted_mix
from sector_signals.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns
from tests.support import frame, collect_sorted_rows

QUOTAS_SCHEMA = "source_index int, blocks bigint"
SETTINGS = MixSettings(volume=1.5, max_epochs=2, block_words=50, shard_blocks=20)
WEIGHTS = [
    ("small", 5),
    ("large", 1),
    ("large", 1),
    (None, 1),
    ("unwanted", None),
    ("absent", 9),
]

# Word counts by source: 100 in "small", 3,000 in "large", 880 with a null source and 20 in "unwanted".
ROWS = [
    *[(1, generate_text(20, 1), "small")] * 4,
    (None, generate_text(20, 2).replace(" ", " \t\n"), "small"),
    *[(10 + n, generate_text(10, n), "large") for n in range(100)],
    (2, generate_text(2000, 3), "large"),
    *[(200 + n, generate_text(20, -n), None) for n in range(44)],
    (3, generate_text(20, 4), "unwanted"),
    (4, None, "large"),
    (5, " ", "empty"),
]


def make_mix(spark, rows: list[tuple]) -> CorpusMix:
    return CorpusMix(
        make_documents_df(spark, rows),
        with_clashing_columns(frame(spark, WEIGHTS, "source string, weight int")),
        SETTINGS,
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population = 30
    successes = 12
    draws = 22
    trials = 20_000
    sample_col = hypergeometric(
        *[lit(value).cast("bigint") for value in (population, successes, draws)],
        col("id"),
    )
    counts = dict(collect_sorted_rows(spark.range(trials).groupBy(sample_col).count()))
    for outcome in range(successes + 1):
        probability = (
            math.comb(successes, outcome)
            * math.comb(population - successes, draws - outcome)
            / math.comb(population, draws)
        )
        assert abs(counts.get(outcome, 0) - trials * probability) <= 4 * math.sqrt(
            trials * probability
        )


@pytest.mark.parametrize("bundle_sources", [256, 1])
def test_shards_are_balanced_and_ranges_cover_each_quota(spark, bundle_sources):
    quotas = {1: 1_000_000, 2: 70_001, 3: 5, 4: 0}
    allocations = collect_sorted_rows(
        split_quotas(frame(spark, quotas.items(), QUOTAS_SCHEMA), 77, 1, bundle_sources)
    )
    allocated_by_source = Counter()
    shard_sizes = Counter()
    for shard, source, start, count in allocations:
        assert start == allocated_by_source[source]
        assert abs(count - quotas[source] / 77) < 200
        allocated_by_source[source] += count
        shard_sizes[shard] += count
    assert allocated_by_source == Counter(quotas)
    assert (
        sorted(shard_sizes) == list(range(77))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_independent_bundles_match_global_shuffle_variance(spark):
    num_sources = 37
    blocks_per_source = 640
    num_shards = 32
    quotas_df = frame(
        spark,
        [(source, blocks_per_source) for source in range(num_sources)],
        QUOTAS_SCHEMA,
    )
    allocations = collect_sorted_rows(
        split_quotas(quotas_df, num_shards, seed=2, bundle_sources=3), "shard", "count"
    )
    shard_sizes = Counter()
    shard_capacity = num_sources * blocks_per_source // num_shards
    for shard, count in allocations:
        shard_sizes[shard] += count
    assert shard_sizes == dict.fromkeys(range(num_shards), shard_capacity)
    expected_variance = (
        shard_capacity / num_sources * (1 - 1 / num_sources) * (1 - 1 / num_shards)
    )
    assert statistics.pvariance([count for _, count in allocations]) == pytest.approx(
        expected_variance, rel=0.15
    )


def test_meets_targets_with_high_cardinality_skewed_sources(spark):
    id_col = col("id")
    source_col = when(id_col % 3 == 0, "hot").otherwise(format_string("%04d", id_col))
    text_col = repeat(lit("word "), (id_col % 400 + 1).cast("int"))
    docs_df = spark.range(6000).select(
        id_col.alias("doc_id"), source_col.alias("source"), text_col.alias("text")
    )
    usage_df = build_weighted_mix(docs_df).usage().join(docs_df, "doc_id")
    source_stats = collect_sorted_rows(
        usage_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    weights = [(5, 2, 1)[i % 3] for i in range(len(source_stats))]
    words_per_weight = max(
        row[2] / weight for row, weight in zip(source_stats, weights)
    )
    for (_, source_size, target, sampled_words), weight in zip(source_stats, weights):
        assert (
            target == pytest.approx(min(2 * source_size, words_per_weight * weight))
            and abs(sampled_words - target) <= 0.5
        )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        1.5 * sum(row[1] for row in source_stats)
    )
    assert len(source_stats) == 4001


def test_each_source_meets_target_after_redistributing_excess(spark, either_path):
    usage = collect_sorted_rows(make_mix(spark, ROWS).usage())
    sampled_totals = Counter()
    for _, doc_size, source_size, target, sampled_words in usage:
        assert 0 <= sampled_words <= 2 * doc_size
        sampled_totals[source_size, round(target, 6)] += sampled_words
    # Of the 6,000-word budget, "small" is capped at 200 and the null source at 1,760, leaving 4,040 for "large".
    assert sampled_totals == Counter(
        {(100, 200): 200, (880, 1760): 1760, (3000, 4040): 4040, (20, 0): 0, (0, 0): 0}
    )
    assert len(usage) == len(ROWS)


def test_shards_contain_sampled_words_and_are_independent_of_row_order(spark):
    columns = ("shard", "position", "words", "document.text", "document.source")
    output_rows = collect_sorted_rows(make_mix(spark, ROWS).shards(), *columns)
    assert output_rows == collect_sorted_rows(
        make_mix(spark, ROWS[::-1]).shards(), *columns
    )
    assert all(
        len(text.split()) == num_words for _, _, num_words, text, _ in output_rows
    )
    assert sum(row[2] for row in output_rows) == 6000
    for shard in range(7):
        shard_rows = [row for row in output_rows if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows))) and len(
            {row[4] for row in shard_rows}
        ) > 1


@pytest.mark.parametrize("rows", [[], [(1, None, "large")]])
def test_samples_no_words_from_empty_input_or_null_text(spark, rows):
    assert collect_sorted_rows(make_mix(spark, rows).usage()) == [
        (1, 0, 0, 0.0, 0)
    ] * len(rows)
