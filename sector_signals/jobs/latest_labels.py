"""The model's latest label for every title ever labelled, stored in a bucketed table to avoid shuffles."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_micros

from sector_signals.functions.dates import EPOCH, to_micros
from sector_signals.operators.labels import LABEL_KEY, latest_labels, read_replies
from sector_signals.sources.stored_table import StoredTable

_SCHEMA = (
    "batch_id bigint, sector_id string, called_at timestamp, pos int, title string, relevante boolean, tipo string, "
    "empresas array<string>, valor string, defaulted boolean, generation int"
)


class LatestLabelStore:
    """Stores generations of labels, all bucketed by title and sector so they merge and join without a shuffle.

    Each write creates a new generation and compacts into it any older ones that are at most twice its size. This keeps
    the number of generations logarithmic and avoids rewriting years of labels in a daily run. ``parser`` converts
    replies to labels.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parser: Callable[[DataFrame], DataFrame] = read_replies,
    ):
        self._table = StoredTable(
            spark, folder, _SCHEMA, col("generation"), bucket_by=LABEL_KEY
        )
        self._read = parser

    def add(self, replies: DataFrame) -> None:
        """Parse and store replies of any age, shuffling only their labels. Replaying them leaves labels unchanged."""
        table = self._table
        sizes = dict(self._table.progress.get("sizes", {}))
        to_compact = []
        last_call = greatest(
            unix_micros(F.max("called_at")), lit(table.progress.get("last_call"))
        )
        size, last_call = replies.agg(count("*"), last_call).first()
        for old_generation in sorted(sizes, key=sizes.get):
            if sizes[old_generation] <= 2 * size:
                to_compact.append(old_generation)
                size += sizes.pop(old_generation)

        labels = table.buckets.spread(latest_labels(self._read(replies)))
        generation = table.version + 1
        if to_compact:
            labels = latest_labels(
                table.read(to_compact).drop("generation").unionByName(labels)
            )
        progress = {"last_call": last_call, "sizes": sizes | {str(generation): size}}
        table.replace_partitions(
            labels.withColumn("generation", lit(generation)), to_compact, **progress
        )

    def read(self) -> DataFrame:
        """Return the latest label per title within each generation."""
        return self._table.read().drop("generation")

    def all_called_before(self, cutoff: datetime) -> bool:
        last_call = self._table.progress.get("last_call")
        return last_call is None or last_call < to_micros(cutoff.astimezone() - EPOCH)
