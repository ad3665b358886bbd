"""Test the pipeline on a synthetic corpus that exercises every stage."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from sector_signals.sources.scratch import materialize
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import frame, collect_sorted_rows

BENCHMARK_TEXT = generate_text(25, -1)


def write_tables(spark, folder: Path, rows: list[tuple]) -> None:
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'mine' AS shard"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, 1) for doc_id, _, _ in rows if doc_id is None or doc_id < 900
    ] + [(901, None)]
    frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def count_text_shuffles(node) -> int:
    is_text_shuffle = (
        node.nodeName() == "Exchange" and "text:" in node.schema().catalogString()
    )
    return is_text_shuffle + sum(
        count_text_shuffles(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        (doc_id, generate_text(5 + 4 * doc_id, doc_id), ["a", "b", None][doc_id % 3])
        for doc_id in range(100)
    ]
    rows += [
        rows[5],
        (None, generate_text(120, 700), "a"),
        (101, rows[7][1], "b"),
        (104, None, "a"),
        (105, "", "a"),
    ]
    rows += [
        (102, f"{generate_text(90, 102)} {BENCHMARK_TEXT}", "a"),
        (103, f"{generate_text(300, 103)} token=madeupvalue", "b"),
    ]
    rows += [
        (doc_id, "again " * (doc_id - 800) ** 2, "a") for doc_id in range(900, 920)
    ]
    write_tables(spark, tmp_path, rows)

    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    id_counts = [
        Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for df in stage_dfs
    ]
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts[:4], id_counts[1:])
    ]
    assert dropped_ids == [list(range(900, 920)), [5, 101, 105], [102], []]
    masked = f"{generate_text(300, 103)} [SECRET]"
    assert collect_sorted_rows(
        stage_dfs[4].filter("doc_id = 103"), "text", "n_chars"
    ) == [(masked, len(masked))]
    words_before, words_after = (
        sum(len((text or "").split()) for (text,) in collect_sorted_rows(df, "text"))
        for df in stage_dfs[-2:]
    )
    assert abs(words_after - 1.5 * words_before) < 2
    assert set(collect_sorted_rows(stage_dfs[-1], "input_shard", "shard")) == {
        ("mine", 0)
    }


def test_later_stages_process_long_text_with_expected_shuffle_counts(
    spark, tmp_path, large_data_paths
):
    text = generate_text(200_000, 2)
    write_tables(
        spark,
        tmp_path,
        [
            *((doc_id, f"{text} token=madeupvalue", "a") for doc_id in (1, 2)),
            (3, BENCHMARK_TEXT, "a"),
        ],
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    shuffle_counts = []
    for _, stage in corpus_pipeline.STAGES[1:]:
        result_df = stage(spark, docs_df, str(tmp_path))
        shuffle_counts.append(
            count_text_shuffles(
                result_df._jdf.queryExecution().executedPlan().initialPlan()
            )
        )
        docs_df = materialize(result_df)
    assert shuffle_counts == [1, 1, 1, 2]
    assert collect_sorted_rows(docs_df.filter("epoch = 0"), "doc_id", "text") == [
        (1, f"{text} [SECRET]")
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, [(1, "token=madeupvalue", "a")])
    masking_stage = corpus_pipeline.STAGES[3]
    calls = []

    def fail_once(spark, docs_df, sf_dir):
        calls.append(docs_df.inputFiles())
        return (
            docs_df.withColumn("text", raise_error("Stopped"))
            if len(calls) == 1
            else docs_df
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [masking_stage, ("last", fail_once)])
    with pytest.raises(PySparkException, match="Stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), "text"
        ) == [("[SECRET]",)]
    assert calls == [calls[0]] * 2 and (tmp_path / "out" / "ledger").exists()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
