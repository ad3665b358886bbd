"""Tests for input formats, stored tables, control files and the scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from sector_signals.scaling.bounded import collect_bounded
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.scratch import (
    frees_scratch,
    materialize,
    scratch_folder,
    scratch_scope,
)
from sector_signals.sources.stored_table import (
    ConcurrentWriteError,
    StoredTable,
    read_stored,
)
from sector_signals.sources.tables import Tables
from tests.builders import make_establishment
from tests.support import frame, collect_sorted_rows

SCHEMA = "month string, n int"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SCHEMA, col("month"))


def test_partitions_are_appended_replaced_and_emptied(spark, reopen, tmp_path):
    assert collect_sorted_rows(reopen().read()) == []
    reopen().append(frame(spark, [("01", 1), ("02", 2), ("03", 3)], SCHEMA), step=1)
    reopen().append(frame(spark, [("01", 4)], SCHEMA))
    reopen().replace_partitions(frame(spark, [("02", 5)], SCHEMA), emptied=["03"])
    assert collect_sorted_rows(read_stored(spark, str(tmp_path))) == [
        ("01", 1),
        ("01", 4),
        ("02", 5),
    ]
    assert collect_sorted_rows(reopen().read(["02", "09"])) == [("02", 5)]
    assert reopen().progress == {"step": 1}


def test_failed_write_leaves_table_unchanged(spark, reopen):
    reopen().replace(frame(spark, [("01", 1)], SCHEMA))
    failing_df = (
        spark.range(9)
        .select(lit("01"), when(col("id") == 8, raise_error("lost")))
        .toDF("month", "n")
    )
    with pytest.raises(Exception, match="lost"):
        reopen().replace(failing_df)
    assert collect_sorted_rows(reopen().read()) == [("01", 1)]


def test_concurrent_updates_conflict_but_rebuilds_do_not(spark, reopen):
    stale_writer, first_writer = reopen(), reopen()
    first_writer.replace(frame(spark, [("01", 1)], SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(frame(spark, [("01", 2)], SCHEMA))
    stale_writer.rebuild(frame(spark, [("01", 3)], SCHEMA))
    assert (
        collect_sorted_rows(first_writer.read()),
        collect_sorted_rows(reopen().read()),
    ) == ([("01", 1)], [("01", 3)])
    assert len(reopen().superseded_folders()) == 2


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_control_file_create_is_exclusive_and_replace_overwrites(
    spark, tmp_path, scheme
):
    # Use a Hadoop ViewFs mount table to simulate a remote file system.
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.test.link./mount", tmp_path.as_uri())
    fs = HadoopFiles(session)
    base_uri = tmp_path.as_uri() if scheme == "file" else "viewfs://test/mount"
    path = f"{base_uri}/inner/note.json"
    assert [fs.create(path, text) for text in ("ação", "second")] == [True, False]
    assert fs.read(path) == "ação"
    fs.replace(path, "third")
    assert (fs.read(path), fs.names(f"{base_uri}/inner")) == ("third", ["note.json"])


@pytest.mark.parametrize("ending", ["json", "csv", "orc"])
def test_reads_non_parquet_input_formats(spark, tmp_path, ending):
    df = frame(
        spark,
        [
            make_establishment(1, nome_fantasia='Água, "a boa"'),
            make_establishment(2, code="0111301"),
        ],
        "establishments",
    )
    path = f"{tmp_path}/release.{ending}"
    df.write.format(ending).options(header=True, escape='"').save(path)
    tables = Tables(spark, str(tmp_path), {"establishments": path})
    assert collect_sorted_rows(
        tables.read_release("establishments")
    ) == collect_sorted_rows(df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_files_are_deleted_on_scope_exit(spark, tmp_path):
    fs, intermediate_dfs = HadoopFiles(spark), []

    @frees_scratch
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    with scratch_scope():
        result_df = double_ids(spark.range(0, 2, 1, 1))
        assert collect_sorted_rows(result_df) == [(0,), (2,)] and not fs.exists(
            *intermediate_dfs[0].inputFiles()
        )
    assert not fs.exists(*result_df.inputFiles())
    fs.discard(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 sectors"):
        collect_bounded(spark.range(3), "sectors", limit=2)
