"""Test the distributed primitives against brute-force results on skewed inputs, using both execution paths."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, lit, repeat, spark_partition_id

from sector_signals.scaling import cooccurrence, graphs, ordering, similarity
from sector_signals.scaling.joins import Lookup, salted_join
from sector_signals.scaling.sessions import throttle_events
from sector_signals.scaling.similarity import SimilaritySearch
from sector_signals.session import temporary_setting
from tests.support import assert_same_rows, parse_utc, frame, collect_sorted_rows

START = parse_utc("2026-03-01")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs span multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def group_nodes_by_label(labelled_nodes) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labelled_nodes:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


def find_connected_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return components


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_path, how):
    df = frame(
        spark,
        enumerate(["hot"] * 40 + ["unlisted"] * 20 + ["a", None]),
        "n int, key string",
    )
    lookup_df = frame(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), (None, 5)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        Lookup(lookup_df).join(df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_supports_nested_maps_and_variants(spark, either_path):
    nested_exprs = [
        "parse_json('1') AS plain",
        "struct(id, array(parse_json('2')) AS `a.b`, map(1, 2) AS m) AS nested",
    ]
    joined_df = Lookup(spark.range(1).toDF("key")).join(
        spark.range(20).selectExpr("0L AS key", *nested_exprs), ["key"]
    )
    assert collect_sorted_rows(joined_df, "nested.id") == list(zip(range(20)))


def test_lookup_is_not_broadcast_when_small_on_disk_but_large_in_memory(spark, capsys):
    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(10_000).select(
            "id", array(repeat(lit("x"), text_length)).alias("texts")
        )
        Lookup(lookup_df).join(spark.range(10), ["id"], stored=True).explain()
        return "SortMergeJoin" not in capsys.readouterr().out

    assert is_broadcast(10) and not is_broadcast(4000)


def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(8000).withColumn("key", lit(1))
    joined_df = salted_join(
        skewed_df, spark.range(2).toDF("key"), ["key"], "inner", rows_per_salt=50
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_row_numbers_and_running_sums_continue_across_range_partitions(
    spark, many_tasks, draw
):
    rows = [(draw.choice("aaaabc"), n, draw.randrange(9)) for n in range(300)]
    df = frame(spark, rows, "key string, n int, value int")
    numbered_df = ordering.with_row_number(df, ["key"], [desc("n")], "number")
    result_df = ordering.running_sum(
        numbered_df, ["key"], [desc("n")], col("value"), "total"
    )
    expected = []
    for key in "abc":
        key_rows = [row for row in reversed(rows) if row[0] == key]
        totals = accumulate(value for _, _, value in key_rows)
        expected += [
            (*row, number, total)
            for number, (row, total) in enumerate(zip(key_rows, totals), start=1)
        ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_exact_percentiles_match_numpy(spark, many_tasks, draw):
    random_values = [
        float(draw.choice([0, draw.randrange(-50, 500)])) for _ in range(400)
    ]
    values_by_key = {"many": random_values, "one": [3.0], "two": [1.0, 2.0]}
    rows = [
        (key, value) for key, group in values_by_key.items() for value in [*group, None]
    ] + [("none", None)]
    quantiles = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "greatest": 1.0}
    result_df = ordering.exact_percentiles(
        frame(spark, rows, "key string, value double"), ["key"], "value", quantiles
    )
    expected = [
        (key, len(group), *np.quantile(group, list(quantiles.values())))
        for key, group in values_by_key.items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_forward_asof_join_matches_next_event(spark, many_tasks, draw):
    probes = [
        (draw.choice("aaabc"), draw.choice([20, draw.randrange(60)]), n)
        for n in range(200)
    ]
    events = [(draw.choice("aaab"), draw.randrange(50), n) for n in range(40)]
    result_df = ordering.asof_join_forward(
        frame(spark, probes, "key string, at int, probe int"),
        frame(spark, events, "key string, at int, event int"),
        ["key"],
        "at",
        "next",
    )
    expected = [
        (
            probe,
            min(
                (event[1:] for event in events if event[0] == key and event[1] >= time),
                default=(0, None),
            )[1],
        )
        for key, time, probe in probes
    ]
    assert collect_sorted_rows(result_df, "probe", "next.event") == expected


def test_throttle_events_matches_sequential_reference(spark, either_path, draw):
    events = [
        (
            draw.choice("aaaaaaab"),
            START + timedelta(hours=6 * draw.randrange(60)),
            seq,
            1,
        )
        for seq in range(150)
    ]
    events.append(("single", START, 999, 1))
    expected: list[list] = []
    for key, seen_ts, seq, _ in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and seen_ts < expected[-1][1] + timedelta(hours=48)
        ):
            expected[-1][3] += 1
        else:
            expected.append([key, seen_ts, seq, 0])
    events_df = frame(spark, events, "key string, seen_ts timestamp, seq bigint, n int")
    assert_same_rows(
        collect_sorted_rows(throttle_events(events_df, ["key"], timedelta(hours=48))),
        expected,
    )


def test_connected_components_handles_chains_stars_and_small_components(
    spark, either_path
):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 201), (201, 200), (300, 300)]
    )
    result_df = graphs.connected_components(frame(spark, edges, "a int, b int"))
    assert group_nodes_by_label(
        collect_sorted_rows(result_df)
    ) == find_connected_components(edges)


def test_nearest_source_breaks_ties_by_name(spark, either_path):
    edges_df = frame(spark, ["zm", "mn", "no", "oa", "np", "xy"], "a string, b string")
    result_df = graphs.nearest_sources(
        edges_df, frame(spark, ["z", "a", "a", "q"], "node string")
    )
    reachable = {
        "a": (0, "a"),
        "z": (0, "z"),
        "m": (1, "z"),
        "o": (1, "a"),
        "n": (2, "a"),
        "p": (3, "a"),
    }
    assert_same_rows(
        collect_sorted_rows(result_df, "node", "hops", "source"),
        [(n, *reachable.get(n, (None, None))) for n in "azmonpxy"],
    )


def test_page_rank_matches_exact_solution(spark, either_path, draw):
    star_edges = [(0, n, draw.randrange(2, 50)) for n in range(1, 30)]
    chain_edges = [(n, n + 1, 2) for n in range(29, 45)]
    edges = [*star_edges, *chain_edges, (46, 47, 900)]
    weights = np.zeros((48, 48))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_scores = np.linalg.solve(
        np.eye(48) - 0.85 * weights / weights.sum(axis=0), np.full(48, 0.15 / 48)
    )
    _, degrees, scores = zip(
        *collect_sorted_rows(
            graphs.page_rank(frame(spark, edges, "a int, b int, weight bigint"))
        )
    )
    assert list(degrees) == (weights > 0).sum(axis=0).tolist()
    assert scores == pytest.approx(expected_scores, rel=5e-4)


def test_cooccurrence_does_not_truncate_large_groups(spark, either_path, draw):
    groups = [
        set(range(60)),
        set(range(50, 90)),
        {95, 96},
        {95, 96},
        *[{1, 55, 200}] * 3,
    ]
    groups += [{0, *draw.sample(range(100), draw.randrange(4))} for _ in range(40)]
    days = [date(2026, 1, 1) + timedelta(draw.randrange(99)) for _ in groups]
    rows = [
        (n, member, len(group), days[n])
        for n, group in enumerate(groups)
        for member in group
    ]
    memberships_df = frame(spark, rows, "group int, member int, width int, date date")
    dates_by_pair = defaultdict(list)
    group_counts = Counter(row[1] for row in rows)
    for group, day in zip(groups, days):
        for pair in combinations(sorted(group), 2):
            dates_by_pair[pair].append(day)

    expected_pairs = [
        (a, b, len(dates), max(dates), group_counts[a], group_counts[b], 47)
        for (a, b), dates in dates_by_pair.items()
        if len(dates) > 1
    ]
    assert_same_rows(
        collect_sorted_rows(cooccurrence.find_recurring_pairs(memberships_df)),
        expected_pairs,
    )
    expected_partner_counts = [
        (member, sum(member in pair for pair in dates_by_pair))
        for member in group_counts
    ]
    assert_same_rows(
        collect_sorted_rows(cooccurrence.count_distinct_partners(memberships_df)),
        expected_partner_counts,
    )


def test_similarity_search_matches_brute_force(spark, either_path, draw):
    token_sets = set()
    for size in (5, 6, 9, 15, 58, 70):
        base_tokens = draw.sample(range(120), size)
        for _ in range(14):
            sampled_tokens = draw.sample(
                base_tokens, size - draw.randrange(1 + size // 5)
            )
            token_sets.add(
                frozenset(
                    sampled_tokens
                    + draw.sample(range(120), draw.randrange(2 + size // 9))
                )
            )
    token_sets |= {
        frozenset([*range(200, 212), unique_token]) for unique_token in range(300, 330)
    }
    timestamps = [START + timedelta(hours=12 * draw.randrange(16)) for _ in token_sets]
    items = list(
        zip(range(len(token_sets)), timestamps, sorted(token_sets, key=sorted))
    )
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, a_ts, x), (b, b_ts, y) in combinations(items, 2)
        if abs(a_ts - b_ts) <= timedelta(hours=72) and 5 * len(x & y) >= 4 * len(x | y)
    ]
    rows = [(n, ts, list(map(str, tokens))) for n, ts, tokens in items]
    items_df = frame(spark, rows, "id int, at timestamp, words array<string>")
    search = SimilaritySearch(items_df, Fraction(4, 5), timedelta(hours=72))
    assert_same_rows(collect_sorted_rows(search.pairs()), expected)
    assert group_nodes_by_label(
        collect_sorted_rows(search.clusters())
    ) == find_connected_components(pair[:2] for pair in expected)


def test_large_clusters_sharing_a_bucket_avoid_all_pairs_comparison_within_clusters(
    spark, large_data_paths, monkeypatch
):
    rows = [
        (n, START, list("abcdefghijkl" + ("mnop" if n < 50 else "MNOP")))
        for n in range(100)
    ]
    # Make the cluster-specific tokens frequent so that both clusters are indexed under the same rare tokens.
    rows += [
        (n, START, [*"mnopMNOP", *(f"{n}{suffix}" for suffix in "qrstuvwxyz")])
        for n in range(100, 160)
    ]
    original_verify = SimilaritySearch._verify
    intra_cluster_counts = []

    def verify_spy(search, candidates_df):
        intra_cluster_counts.append(
            candidates_df.filter("id div 50 = other_id div 50")
            .select("id", "other_id")
            .distinct()
            .count()
        )
        return original_verify(search, candidates_df)

    monkeypatch.setattr(SimilaritySearch, "_verify", verify_spy)
    items_df = frame(spark, rows, "id bigint, at timestamp, words array<string>")
    clusters_df = SimilaritySearch(
        items_df, Fraction(4, 5), timedelta(days=1)
    ).clusters()
    assert collect_sorted_rows(clusters_df.groupBy("component").count(), "count") == [
        (50,),
        (50,),
    ]
    assert sum(intra_cluster_counts) < 50 * 49 / 3


def build_similarity_search(spark, token_sets: list[set[str]]) -> SimilaritySearch:
    rows = [(n, START, sorted(tokens)) for n, tokens in enumerate(token_sets)]
    items_df = frame(spark, rows, "id bigint, at timestamp, words array<string>")
    return SimilaritySearch(items_df, Fraction(4, 5), timedelta(days=1))


def find_similar_pairs(token_sets: list[set[str]]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]


def test_candidate_pairs_sharing_only_rare_tokens_are_pruned_before_shuffle(
    spark, draw, monkeypatch
):
    common_tokens = [f"stock{n}" for n in range(28)]
    token_sets = [
        {f"firm{n % 4}", f"town{n % 4}", *draw.sample(common_tokens, 14)}
        for n in range(240)
    ]
    token_sets += [tokens | {"again"} for tokens in token_sets[:5]]
    original_verify = SimilaritySearch._verify
    candidate_counts = []

    def verify_spy(search, candidates_df):
        candidate_counts.append(
            candidates_df.select("id", "other_id").distinct().count()
        )
        return original_verify(search, candidates_df)

    monkeypatch.setattr(SimilaritySearch, "_verify", verify_spy)
    with temporary_setting(spark, "spark.sectorSignals.membersPerTile", "40"):
        assert group_nodes_by_label(
            collect_sorted_rows(build_similarity_search(spark, token_sets).clusters())
        ) == find_connected_components(find_similar_pairs(token_sets))
    assert len(candidate_counts) == 1 and candidate_counts[0] < len(token_sets)


@pytest.mark.parametrize("ranked_words", [20, 1000])
def test_similarity_search_finds_all_pairs_regardless_of_token_frequency_or_ranking(
    spark, draw, monkeypatch, ranked_words
):
    token_sets = []
    for story in range(40):
        base_tokens = [f"{story}-{n}" for n in range(story % 6)] + [
            str(n) for n in draw.sample(range(30), 6 + story % 11)
        ]
        token_sets += [
            {
                *draw.sample(base_tokens, len(base_tokens) - draw.randrange(3)),
                str(draw.randrange(90)),
            }
            for _ in range(6)
        ]
    token_sets += [{*"abcdefghijkl", f"own{n}"} for n in range(90)]
    monkeypatch.setattr(similarity, "RANKED_WORDS", ranked_words)
    with temporary_setting(spark, "spark.sectorSignals.membersPerTile", "64"):
        search = build_similarity_search(spark, token_sets)
        expected = find_similar_pairs(token_sets)
        assert_same_rows(collect_sorted_rows(search.pairs(), "a", "b"), expected)
        assert group_nodes_by_label(
            collect_sorted_rows(search.clusters())
        ) == find_connected_components(expected)
