"""Incremental storage for search responses and model replies, parsed once and reused across news job runs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from sector_signals.clock import Clock
from sector_signals.functions.dates import month_start, to_utc_date
from sector_signals.jobs.latest_labels import LatestLabelStore
from sector_signals.operators.labels import read_replies
from sector_signals.operators.pages import HIT_COLUMNS, read_article_pages
from sector_signals.operators.realignment import read_realigned
from sector_signals.session import run_concurrently
from sector_signals.sources.scratch import materialize, scratch_scope
from sector_signals.sources.stored_table import StoredTable
from sector_signals.sources.tables import Tables

HITS_SCHEMA = (
    "page_id bigint, sector_id string, fetched_at timestamp, pos int, seen_ts timestamp, stamp_valid boolean, "
    "seendate string, title string, domain string, url string"
)
REPLIES_SCHEMA = "batch_id bigint, sector_id string"

_RECEIPTS_PARTITION = "receipts"
# Partition for hits whose timestamp is null or outside the years 2000-2099.
_UNDATED_PARTITION = "undated"


class ParsedLog:
    """Stores the parsed rows of an append-only log whose entries have a unique ``key`` and a landing timestamp.

    A receipt for each entry, valid or not, is committed atomically with its rows, so each is loaded exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        time_col: str,
        partition: Column,
    ):
        partition = when(col("loaded_at").isNotNull(), _RECEIPTS_PARTITION).otherwise(
            partition
        )
        self._table = StoredTable(
            spark, folder, f"{schema}, loaded_at timestamp", partition
        )
        self._key, self._time = key, time_col

    def load(
        self,
        entries: DataFrame,
        parse: Callable[[DataFrame], DataFrame | None],
        loaded_at: datetime,
    ) -> None:
        """Parse and store the entries that have no receipt yet.

        ``parse`` may write the rows elsewhere and return None, provided the write is idempotent on retry.
        """
        with scratch_scope():
            pending = entries.select(self._key, "sector_id", self._time)
            if self._table.version:
                pending = materialize(
                    pending.join(self.receipts(), self._key, "left_anti")
                )
                if pending.isEmpty():
                    return
                # The lower bound on the timestamp lets the scan skip the bodies of old entries.
                entries = entries.filter(
                    col(self._time) >= pending.select(F.min(self._time)).scalar()
                )
                entries = entries.join(pending, self._key, "left_semi")
            parsed = parse(entries)
            receipts = pending.withColumn("loaded_at", lit(loaded_at))
            self._table.append(
                receipts
                if parsed is None
                else parsed.unionByName(receipts, allowMissingColumns=True)
            )

    def receipts(self) -> DataFrame:
        """Return the key, ``sector_id`` and ``loaded_at`` run timestamp of each loaded entry."""
        return self._table.read([_RECEIPTS_PARTITION]).select(
            self._key, "sector_id", "loaded_at"
        )

    def read(self, partitions: list[str]) -> DataFrame:
        return self._table.read(partitions).drop("loaded_at")


class NewsStore:
    """Stores hits, partitioned by the month of ``seen_ts``, and labels in an output directory.

    With ``landed_before``, data that landed at or after the cutoff is neither loaded nor returned. With ``realign``,
    labels come from ``read_realigned`` and are stored separately, so both modes can share an output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        landed_before: datetime | None = None,
        realign: bool = False,
    ):
        month = month_start(to_utc_date("seen_ts"))
        partition = when(
            year(month).between(2000, 2099), month.cast("string")
        ).otherwise(_UNDATED_PARTITION)
        self.pages = ParsedLog(
            spark,
            f"{out_dir}/parsed_pages",
            HITS_SCHEMA,
            "page_id",
            "fetched_at",
            partition,
        )
        labels_dir, self._read = (
            (f"{out_dir}/realigned", read_realigned)
            if realign
            else (out_dir, read_replies)
        )
        self.replies = ParsedLog(
            spark,
            f"{labels_dir}/loaded_replies",
            REPLIES_SCHEMA,
            "batch_id",
            "called_at",
            lit(_UNDATED_PARTITION),
        )
        self._latest = LatestLabelStore(
            spark, f"{labels_dir}/latest_labels", self._read
        )
        self._spark = spark
        self._landed_before = landed_before

    def load(self, tables: Tables, clock: Clock, replies: bool = True) -> None:
        """Ingest new pages and model replies. Pass ``replies=False`` when a labeller replaces the reply log."""

        def load_pages() -> None:
            landed_pages = self._known(tables.read("article_pages"), "fetched_at")
            self.pages.load(
                landed_pages,
                lambda pages: read_article_pages(pages, "fetched_at"),
                clock.now,
            )

        def load_replies() -> None:
            self.replies.load(
                self._known(tables.read("label_replies"), "called_at"),
                self._latest.add,
                clock.now,
            )

        run_concurrently(
            self._spark, [load_pages, load_replies] if replies else [load_pages]
        )

    def hits(self, clock: Clock) -> DataFrame:
        """Return hits from the months overlapping the horizon, plus undated hits. Other partitions are pruned."""
        partitions = [
            *(month.isoformat() for month in clock.horizon_months()),
            _UNDATED_PARTITION,
        ]
        return self._known(self.pages.read(partitions), "fetched_at").select(
            *HIT_COLUMNS
        )

    def labels(self, tables: Tables) -> DataFrame:
        """Return a superset of the latest labels for all titles, since a recurring headline reuses its label.

        Labels come from the bucketed store. Replies are reparsed only if the cutoff excludes the latest call.
        """
        if not self._landed_before or self._latest.all_called_before(
            self._landed_before
        ):
            return self._latest.read()
        return self._read(self._known(tables.read("label_replies"), "called_at"))

    def _known(self, df: DataFrame, time_col: str) -> DataFrame:
        return (
            df.filter(col(time_col) < lit(self._landed_before))
            if self._landed_before
            else df
        )
