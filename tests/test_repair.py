"""Tests for restoring dropped non-ASCII letters by learning from intact headlines. The corrupted texts are synthetic."""

import pyarrow.parquet as pq

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.jobs.news_ingest import NewsOptions, store_labelled_articles
from sector_signals.labellers import make_keyword_labeller
from sector_signals.operators.repair import with_repairs
from sector_signals.plans.feed import repaired_headlines, repaired_momentum
from sector_signals.sources.tables import Tables
from tests.builders import (
    EVENT_RULES,
    days_ago,
    make_headline,
    make_hit,
    make_label,
    make_page,
    make_reply,
    write_tables,
)
from tests.support import frame, collect_sorted_rows

INTACT_TITLES = [
    template.format(number)
    for number in range(12)
    for template in (
        "Produção de saúde sobe {}% no país",
        "Escola ouve os pais de {} mil crianças",
        "Agência aplica multa à Águas do Sul, de R$ {} milhões",
        "Avô e avó: seu avô tem {} anos, como sua avó",
        "Рынок {} растёт",
    )
]


def damaged(text: str) -> str:
    return "".join(char for char in text if char.isascii() or not char.isalpha())


def get_repaired_titles(
    spark, titles: list[str | None]
) -> dict[str | None, str | None]:
    pairs = collect_sorted_rows(
        with_repairs(frame(spark, zip(titles), "title string").repartition(3))
    )
    assert len(pairs) == len(titles) and len(set(pairs)) == len(set(titles))
    return dict(pairs)


def test_restores_letters_from_adjacent_words_and_headline_context_preserving_case(
    spark, either_path
):
    repaired_titles = [
        "Produção cai",
        "PRODUÇÃO DE SAÚDE: MULTA À ÁGUAS",
        "\tSaúde, Águas e  5 milhões\xa0\U0001f600!",
        "Agência aplica multa à Alfa no país",
        "Produção une seu avô e sua avó",
        "Produção anima os pais de alunos",
        "saúde " * 500,
    ]
    unchanged_titles = [
        "Escola ouve os pais",
        "Sade é um autor",
        "dois  vazios",
        "saúde",
        "palavra nova",
        "",
        "  ",
        None,
    ]
    expected = {damaged(title): title for title in repaired_titles} | {
        title: title for title in (*unchanged_titles, *INTACT_TITLES)
    }
    assert get_repaired_titles(spark, [*expected, "Produo cai", None]) == expected


def test_repairs_ambiguous_word_only_when_title_has_clearly_corrupted_word(spark):
    training_titles = [
        f"{word} não vê {number} milhões"
        for number in range(9)
        for word in ("Aço", "Aço já", "Ao")
    ]
    repairs = get_repaired_titles(
        spark, [*training_titles, "Ao leste", "Ao leste, milhes"]
    )
    assert (repairs["Ao leste"], repairs["Ao leste, milhes"]) == (
        "Ao leste",
        "Aço leste, milhões",
    )


def test_word_level_precision_and_recall_on_held_out_headlines(spark, sample_data):
    feed = pq.read_table(sample_data / "sf0.01" / "raw_articles.parquet")
    titles = sorted(set(feed["title"].drop_null().to_pylist()))
    held_out = [title for title in titles if damaged(title) != title][::5]
    repairs = get_repaired_titles(
        spark, [*set(titles) - set(held_out), *map(damaged, held_out)]
    )
    assert all(
        damaged(repaired) == damaged(title) for title, repaired in repairs.items()
    )

    title_versions = (
        (title, damaged(title), repairs[damaged(title)]) for title in held_out
    )
    word_triples = [
        triple
        for versions in title_versions
        for triple in zip(*(text.split(" ") for text in versions), strict=True)
    ]
    true_positives = sum(
        original == repaired != corrupted
        for original, corrupted, repaired in word_triples
    )
    assert (
        true_positives
        / sum(repaired != corrupted for _, corrupted, repaired in word_triples)
        > 0.98
    )
    assert (
        true_positives
        / sum(original != corrupted for original, corrupted, _ in word_triples)
        > 0.9
    )


def test_repaired_headlines_reports_recovered_sectors(spark, tmp_path):
    titles = [
        "Produo de sade animal",
        "Hospital gasta milhes em sade",
        "Sem dano",
        *INTACT_TITLES,
    ]
    rows = [make_headline(seq, title, days_ago(1)) for seq, title in enumerate(titles)]
    data_dir = write_tables(
        tmp_path,
        raw_articles=[*rows, rows[0], rows[0] | {"seq": -1, "sourcecountry": "PT"}],
    )
    assert collect_sorted_rows(
        repaired_headlines(spark, str(data_dir)), "seq", "repaired", "sectors_gained"
    ) == [
        (-1, "Produção de saúde animal", []),
        (0, "Produção de saúde animal", ["agro", "saude"]),
        (1, "Hospital gasta milhões em saúde", []),
    ]


def test_repaired_momentum_adds_missed_headlines_and_drops_corrupted_duplicates(
    spark, tmp_path
):
    titles = [
        "Produo de sade animal",
        "Hospital gasta milhões",
        "Hospital gasta milhes",
        "Produo de sade cai",
    ]
    rows = [make_headline(seq, title, days_ago(1)) for seq, title in enumerate(titles)]
    rows += [
        make_headline(seq, title, days_ago(150))
        for seq, title in enumerate(INTACT_TITLES, len(rows))
    ]
    result_df = repaired_momentum(spark, str(write_tables(tmp_path, raw_articles=rows)))
    expected = [("agro", 0, 1), ("escolas", 0, 0), ("saude", 2, 3), ("tech", 2, 1)]
    assert (
        collect_sorted_rows(result_df, "sector_id", "count30", "repaired_count30")
        == expected
    )


def test_news_job_with_repair_deduplicates_corrupted_titles_and_preserves_labels(
    spark, tmp_path
):
    titles = ["Produo de sade cai", "Produção de saúde cai"]
    hits = [make_hit(title, days_ago(9)) for title in titles] + [
        make_hit(title, days_ago(11)) for title in INTACT_TITLES
    ]
    replies = [make_reply(1, titles, [make_label("Distress"), make_label("IPO")])]
    tables = Tables(
        spark,
        str(
            write_tables(
                tmp_path, article_pages=[make_page(1, hits)], label_replies=replies
            )
        ),
    )

    def ingest_and_collect(**options: object) -> list[tuple]:
        articles_df = store_labelled_articles(
            tables, f"{tmp_path}/out", DEFAULT_CLOCK, NewsOptions(**options)
        )
        return collect_sorted_rows(
            articles_df.filter("title LIKE '%cai'"), "title", "tipo", "defaulted"
        )

    assert ingest_and_collect() == [
        (titles[0], "Distress", False),
        (titles[1], "IPO", False),
    ]
    assert ingest_and_collect(repair=True) == [(titles[1], "Distress", False)]
    assert ingest_and_collect(
        repair=True, labeller=make_keyword_labeller(EVENT_RULES)
    ) == [(titles[1], "Tese", False)]
