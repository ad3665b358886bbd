"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from sector_signals.session import clone_session
from sector_signals.sources.files import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which lasts until the application ends.

    Only a local session may leave that setting unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sector-signals-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = (
        f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )
    HadoopFiles(spark).make_temporary(folder)
    return folder


class ScratchTable:
    """A temporary Parquet table, deleted by ``free`` or when its scope or the application exits."""

    def __init__(self, rows: DataFrame, rows_per_task: int | None = None):
        spark = rows.sparkSession
        self._rows_per_task = rows_per_task
        self._files = HadoopFiles(spark)
        self._folder = scratch_folder(spark, "step")
        if scope := _current_scope.get():
            scope.callback(self.free)
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows with the same schema and refresh ``self.rows`` to include them."""
        spark = rows.sparkSession
        writer = rows.write.mode("append")
        if self._rows_per_task:
            writer = writer.option("maxRecordsPerFile", self._rows_per_task)
            # Setting openCostInBytes to maxPartitionBytes stops Spark from packing multiple files into one task.
            max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
            spark = clone_session(
                spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
            )
        writer.parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)

    def free(self) -> None:
        """Delete the table. DataFrames that depend on it must not be evaluated afterwards."""
        self._files.discard(self._folder)


def materialize(rows: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, freezes non-deterministic columns and gives the optimiser accurate size statistics.
    Each task reads at most ``rows_per_task`` rows, regardless of the compression ratio.
    """
    return ScratchTable(rows, rows_per_task).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within this context on exit."""
    with ExitStack() as scope, _use_scope(scope):
        yield


def frees_scratch[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as scope:
            with _use_scope(scope):
                result = compute(*args, **kwargs)
            return materialize(result)

    return wrapper


@contextmanager
def _use_scope(scope: ExitStack) -> Iterator[None]:
    token = _current_scope.set(scope)
    try:
        yield
    finally:
        _current_scope.reset(token)
