"""Versioned report storage shared by the news and registry jobs, with one small file per version."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit

from sector_signals.functions.json_values import to_canonical_json, with_parsed_json
from sector_signals.functions.literals import single_row_df
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ReportVersion:
    """A report version. Version 0 has no body and means that no report has been published yet."""

    version_id: int = 0
    body: str | None = None

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with ``version_id`` and ``body`` columns."""
        version_id = lit(self.version_id).cast("bigint")
        body = lit(self.body).cast("string")
        # Use explode so that Spark does not inline the body literal into every expression that references it.
        return single_row_df(spark).select(
            version_id.alias("version_id"), explode(array(body)).alias("body")
        )


class ReportStore:
    """Stores report versions in ``folder``, continuing from an optional read-only ``history`` with the same columns."""

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._history = history
        self._files = HadoopFiles(spark)

    def latest(self) -> ReportVersion:
        """Return the version with the highest ID across the store and its history."""
        candidates = [ReportVersion()]
        if self._history is not None:
            latest_rows = (
                self._history.select("version_id", "body")
                .orderBy(desc("version_id"))
                .take(1)
            )
            candidates += [ReportVersion(*row) for row in latest_rows]
        for path in self._paths()[-1:]:
            record = json.loads(self._files.read(path))
            candidates.append(ReportVersion(record["version_id"], record["body"]))
        return max(reversed(candidates), key=lambda version: version.version_id)

    def versions(self) -> DataFrame:
        """Return the versions published to this store, using the ``report_versions`` schema."""
        return self.spark.read.schema(SCHEMAS["report_versions"]).json(self._paths())

    def update(
        self, transform: Callable[[DataFrame], DataFrame], job: str, now: datetime
    ) -> tuple[ReportVersion, bool]:
        """Transform the latest report and publish it if it changed. Return the current version and whether it is new.

        Uses optimistic concurrency: each version ID can be committed only once, and on conflict ``transform`` is
        reapplied to the latest version. Concurrent jobs need no lock and preserve each other's report blocks.
        """
        while True:
            current = self.latest()
            df = with_parsed_json(transform(current.frame(self.spark)), "new", "body")
            df = with_parsed_json(df, "old", lit(current.body).cast("string"))
            body, unchanged = df.select(
                "body", to_canonical_json("new").eqNullSafe(to_canonical_json("old"))
            ).first()
            if unchanged:
                return current, False
            version = ReportVersion(current.version_id + 1, body)
            record = json.dumps(
                {**asdict(version), "committed_at": now.isoformat(), "job": job},
                ensure_ascii=False,
            )
            if self._files.create(
                f"{self.folder}/{version.version_id:019d}.json", record
            ):
                return version, True

    def _paths(self) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in self._files.names(self.folder)
            if name.endswith(".json")
        ]


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON report file as version 1, suitable for use as the ``history`` of a ``ReportStore``."""
    return spark.read.text(path, wholetext=True).select(
        lit(1).alias("version_id"), col("value").alias("body")
    )


def write_report_file(spark: SparkSession, version: ReportVersion, path: str) -> None:
    """Atomically overwrite the report file loaded by the front end, as UTF-8 with accents unescaped."""
    HadoopFiles(spark).replace(path, version.body)
