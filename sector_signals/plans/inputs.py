"""Input loaders and helpers shared by the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sector_signals.clock import Clock
from sector_signals.jobs.registry_load import read_normalized_snapshots
from sector_signals.operators import registry
from sector_signals.operators.archive import normalize_archive_records
from sector_signals.operators.articles import articles_from_feed
from sector_signals.operators.labels import filter_relevant
from sector_signals.operators.rules import with_rule_events
from sector_signals.sources.scratch import scratch_folder
from sector_signals.sources.tables import Tables


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch folder under the shared checkpoint folder.

    The scratch folder only lasts for the lifetime of the application.
    """
    return out_dir or scratch_folder(spark, "output")


def feed_articles(tables: Tables, clock: Clock, fields: Sequence[str]) -> DataFrame:
    """Load deduplicated feed articles within the time horizon, with their keys, arrival order and ``fields``."""
    return articles_from_feed(
        tables.read("raw_articles"), tables.sectors, clock, fields
    )


def load_relevant_feed_articles(
    tables: Tables, clock: Clock, fields: Sequence[str] = ("date", "title")
) -> DataFrame:
    """Load deduplicated feed articles that the event rules classify as business news, with their ``tipo``."""
    return filter_relevant(
        with_rule_events(feed_articles(tables, clock, fields), tables.event_rules)
    )


def archive(tables: Tables) -> DataFrame:
    """Load and normalise all archive records."""
    return normalize_archive_records(tables.read("gkg"))


def load_establishments(tables: Tables) -> DataFrame:
    """Load normalised establishments from all snapshots."""
    return read_normalized_snapshots(tables, "establishments")


def load_companies(tables: Tables) -> DataFrame:
    """Load normalised companies from all snapshots."""
    return read_normalized_snapshots(tables, "companies")


def load_latest_establishments(tables: Tables) -> DataFrame:
    return registry.latest_snapshot(load_establishments(tables))


def load_latest_companies(tables: Tables) -> DataFrame:
    return registry.latest_snapshot(load_companies(tables))
