"""Helpers to run a stream over all available files, applying each micro-batch exactly once.

Most streams in this package must count arbitrarily late rows. A watermark would drop them, and a state
store without a watermark would grow unbounded. State is therefore kept in a time-partitioned stored
table, and each micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sector_signals.sources.scratch import scratch_scope
from sector_signals.sources.stored_table import StoredTable


def get_last_applied_batch_id(table: StoredTable) -> int:
    """Return the last ``batch_id`` committed to the table, or -1 if there is none."""
    return table.progress.get("batch_id", -1)


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    return get_last_applied_batch_id(table) >= batch_id


def process_available_batches(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` for each new micro-batch. Its last step must write to ``table`` with that ``batch_id``.

    Spark replays a micro-batch if the query stopped before checkpointing it. A batch already applied is skipped.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id + 1):
            raise RuntimeError(
                f"{table.folder} is ahead of its checkpoint; rebuild it in a new folder."
            )
        if not is_batch_applied(table, batch_id):
            with scratch_scope():
                process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", f"{table.folder}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
