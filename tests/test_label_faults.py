"""Tests for realigning labels after skipped titles and isolating rejected titles. All replies are synthetic."""

import json
import random
from collections.abc import Sequence
from itertools import combinations
from math import ceil, log2

import pytest

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.jobs.labelling import classify_headlines, read_rejected_titles
from sector_signals.jobs.news_ingest import NewsOptions, store_labelled_articles
from sector_signals.labellers import make_keyword_labeller
from sector_signals.operators.labels import parse_replies
from sector_signals.operators.realignment import (
    learn_weights,
    realign_labels,
    with_elements,
)
from sector_signals.plans import search
from sector_signals.sources.tables import Tables
from tests.builders import (
    EVENT_RULES,
    days_ago,
    make_hit,
    make_label,
    make_page,
    make_reply,
    write_tables,
)
from tests.support import Stopped, frame, collect_sorted_rows, stopping_at

WEIGHTS = {"names": [0.0, -3.0, 1.0, 2.0], "value": [0.25, -1.0, -2.0, 1.5]}


def make_parsed_replies_df(spark, replies: list[dict]):
    return parse_replies(frame(spark, replies, "label_replies"))


def test_realigns_labels_only_with_matching_evidence(spark):
    titles = [
        "Alfavest compra",
        "Sem nome capta R$ 5 mi",
        "COLGIO BETAMAR faz IPO",
        None,
        "Gamalux fecha",
    ]
    merger_label = make_label("M&A", ["Alfavest"])
    funding_label = make_label("Captação", [], "R$5 milhões")
    ipo_label = make_label("IPO", ["Colégio Betamar"])
    replies = [
        make_reply(
            1,
            titles,
            [funding_label, ipo_label, 7, make_label("Distress", [" gamalux ", 3])],
        ),
        make_reply(2, titles, [merger_label, ipo_label]),
        make_reply(3, titles, [merger_label, funding_label, ipo_label]),
        make_reply(4, ["um", "dois", "três"], [make_label("IPO"), None]),
        make_reply(5, titles[:2], [funding_label, merger_label]),
        make_reply(6, titles[:1], [funding_label, merger_label]),
        make_reply(7, titles[:2], []),
        make_reply(8, titles[:2], "no JSON"),
        make_reply(9, [], [merger_label]),
    ]
    labels_by_batch: dict[int, list] = {}
    columns = ("batch_id", "pos", "element", "tipo", "defaulted")
    for batch_id, _, element, tipo, defaulted in collect_sorted_rows(
        realign_labels(make_parsed_replies_df(spark, replies)), *columns
    ):
        labels_by_batch.setdefault(batch_id, []).append(
            (element, None if defaulted else tipo)
        )
    unmatched = (None, None)
    assert labels_by_batch == {
        1: [unmatched, (0, "Captação"), (1, "IPO"), (2, None), (3, "Distress")],
        2: [(0, "M&A"), unmatched, (1, "IPO"), unmatched, unmatched],
        3: [(0, "M&A"), (1, "Captação"), (2, "IPO"), unmatched, unmatched],
        4: [(0, "IPO"), (1, None), unmatched],
        5: [(0, "Captação"), (1, "M&A")],
        6: [(0, "Captação")],
        7: [unmatched, unmatched],
        8: [unmatched, unmatched],
    }


def test_selects_highest_scoring_order_preserving_alignment(spark):
    rng = random.Random(1)

    def sample_features(count: int) -> list[tuple[str, str]]:
        names = ["", "Alfa", "Brio", "Cume"]
        values = ["", "$1", "$12"]
        return [(rng.choice(names), rng.choice(values)) for _ in range(count)]

    def score_match(label: tuple[str, str], title: tuple[str, str]) -> float:
        name_index = (3 if label[0] == title[0] else 1) if label[0] else 0
        value_index = (3 if label[1] == title[1] else 2) if label[1] else bool(title[1])
        return WEIGHTS["names"][name_index] + WEIGHTS["value"][value_index]

    def score_alignment(titles: list, labels: list, positions: Sequence[int]) -> float:
        skips = positions[-1] + 1 - len(positions)
        return (
            sum(
                score_match(label, titles[pos]) for label, pos in zip(labels, positions)
            )
            - 0.5 * skips
        )

    batches = [
        (sample_features(size), sample_features(rng.randrange(1, size)))
        for size in rng.choices(range(2, 10), k=300)
    ]
    replies = [
        make_reply(
            batch_id,
            list(map(" ".join, titles)),
            [make_label("IPO", [name], value) for name, value in labels],
        )
        for batch_id, (titles, labels) in enumerate(batches)
    ]
    alignments = collect_sorted_rows(
        with_elements(make_parsed_replies_df(spark, replies), WEIGHTS, skip_cost=0.5),
        "batch_id",
        "elements",
    )
    for (titles, labels), (_, elements) in zip(batches, alignments, strict=True):
        positions = [pos for pos, element in enumerate(elements) if element is not None]
        assert [elements[pos] for pos in positions] == list(range(len(labels)))
        candidates = combinations(range(len(titles)), len(labels))
        assert score_alignment(titles, labels, positions) == max(
            score_alignment(titles, labels, candidate) for candidate in candidates
        )


def test_alignment_skips_middle_of_duplicate_titles(spark):
    reply = make_reply(
        1,
        ["Alfa"] * 5 + ["Brio"],
        [make_label("IPO", ["Alfa"])] * 4 + [make_label("IPO", ["Brio"])],
    )
    assert collect_sorted_rows(
        with_elements(make_parsed_replies_df(spark, [reply]), WEIGHTS), "elements"
    ) == [([0, 1, None, 2, 3, 4],)]


def test_name_match_weight_is_lower_when_adjacent_titles_share_name(spark):
    def learn_name_match_weight(names: list[str]) -> float:
        replies = [
            make_reply(batch_id, names, [make_label("IPO", [name]) for name in names])
            for batch_id in range(100)
        ]
        return learn_weights(make_parsed_replies_df(spark, replies))["names"][-1]

    assert (
        learn_name_match_weight(["Alfa"] * 3)
        < 0.1
        < 3
        < learn_name_match_weight(["Alfa", "Brio", "Cume"])
    )


def test_realignment_preserves_most_sample_labels_and_avoids_shuffle(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    realigned_df = search.realigned_labels(spark, data_dir).drop("element")
    original_df = search.reply_labels(spark, data_dir)
    assert (
        "Exchange" not in realigned_df._jdf.queryExecution().executedPlan().toString()
    )
    pairs = list(
        zip(
            collect_sorted_rows(realigned_df),
            collect_sorted_rows(original_df),
            strict=True,
        )
    )
    assert sum(after != before for after, before in pairs) < len(pairs) / 200


def test_news_job_applies_realign_option_to_existing_output(spark, tmp_path):
    titles = ["Alfavest compra", "Betamar faz IPO"]
    pages = [make_page(1, [make_hit(title, days_ago(1)) for title in titles])]
    partial_labels = [make_label("IPO", ["Betamar"])]
    data_dir = write_tables(
        tmp_path / "data",
        article_pages=pages,
        label_replies=[make_reply(1, titles, partial_labels)],
    )
    for realign, expected in [(False, ["IPO", "Tese"]), (True, ["Tese", "IPO"])]:
        options = NewsOptions(realign=realign)
        labelled_df = store_labelled_articles(
            Tables(spark, str(data_dir)), str(tmp_path), DEFAULT_CLOCK, options
        )
        assert collect_sorted_rows(labelled_df, "title", "tipo") == list(
            zip(titles, expected)
        )


def make_batched_articles_df(spark, batches: list[list[str]]):
    rows = [
        (f"s{n}", title, pos, title)
        for n, titles in enumerate(batches)
        for pos, title in enumerate(titles)
    ]
    return frame(
        spark, rows, "sector_id string, fingerprint string, seq int, title string"
    )


def make_strict_labeller(log_path: str):
    def label_titles(titles: list[str]) -> str:
        with open(log_path, "a") as log:
            log.write(json.dumps(titles) + "\n")
        if any("bad" in title for title in titles):
            raise ValueError("Rejected.")
        return json.dumps([{"tipo": "IPO", "valor": title} for title in titles])

    return label_titles


def test_isolation_rejects_only_bad_titles_with_bounded_calls(spark, tmp_path):
    rng = random.Random(2)
    log_path = tmp_path / "calls"
    cases = [
        (size, bad_positions)
        for size in range(1, 6)
        for count in range(6)
        for bad_positions in combinations(range(size), count)
    ]
    cases += [
        (20, rng.sample(range(20), count)) for count in (0, *[1] * 9, 2, 2, 3, 7, 20)
    ]
    batches = [
        [
            f"s{i} {pos} {'bad' if pos in bad_positions else 'good'}"
            for pos in range(size)
        ]
        for i, (size, bad_positions) in enumerate(cases)
    ]
    articles_df = make_batched_articles_df(spark, batches)
    labeller = make_strict_labeller(str(log_path))
    labelled_df = classify_headlines(
        articles_df, ["seq"], labeller, str(tmp_path), isolate=True
    )

    titles = sorted(sum(batches, []))
    expected = [
        (title, *(("Tese", "", True) if "bad" in title else ("IPO", title, False)))
        for title in titles
    ]
    assert (
        collect_sorted_rows(labelled_df, "title", "tipo", "valor", "defaulted")
        == expected
    )
    rejected = collect_sorted_rows(
        read_rejected_titles(spark, str(tmp_path)), "title", "error"
    )
    assert rejected == [
        (title, "ValueError('Rejected.')") for title in titles if "bad" in title
    ]
    sectors_per_call = [
        {title.split()[0] for title in json.loads(line)}
        for line in log_path.read_text().splitlines()
    ]
    for sector_id, calls in set(collect_sorted_rows(labelled_df, "sector_id", "calls")):
        size, bad_positions = cases[int(sector_id[1:])]
        assert (
            sectors_per_call.count({sector_id})
            == calls
            <= 1 + 2 * len(bad_positions) * ceil(log2(size))
        )


def test_restart_labels_only_uncommitted_batches(spark, tmp_path):
    log_path = tmp_path / "calls"
    articles_df = make_batched_articles_df(
        spark, [["bad", *(f"good {i}" for i in range(21))]]
    )

    def run_labelling():
        labeller = make_strict_labeller(str(log_path))
        return classify_headlines(
            articles_df,
            ["seq"],
            labeller,
            str(tmp_path),
            batches_per_commit=1,
            isolate=True,
        )

    with stopping_at("labels", after=1), pytest.raises(Stopped):
        run_labelling()
    log_path.write_text("")
    assert collect_sorted_rows(run_labelling().filter("defaulted"), "title") == [
        ("bad",)
    ]
    assert json.loads(log_path.read_text()) == ["good 19", "good 20"]


@pytest.mark.parametrize("role", ["labeller", "retry_with"])
def test_news_job_isolates_failures_for_primary_and_retry_labellers(
    spark, tmp_path, role
):
    hits = [
        make_hit("Alfa faz IPO", days_ago(1)),
        make_hit("compra " * 50, days_ago(2)),
    ]
    tables = Tables(
        spark, str(write_tables(tmp_path / "data", article_pages=[make_page(1, hits)]))
    )
    options = NewsOptions(
        **{role: make_keyword_labeller(EVENT_RULES)}, isolate_failures=True
    )
    labelled_df = store_labelled_articles(tables, str(tmp_path), DEFAULT_CLOCK, options)
    assert collect_sorted_rows(labelled_df, "tipo", "defaulted") == [
        ("IPO", False),
        ("Tese", True),
    ]
