"""Metadata about the inputs of the stored news, compared between runs to detect which data is stale."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from sector_signals.clock import Clock
from sector_signals.settings import EventRule, Sector


@dataclass(frozen=True)
class NewsConfiguration:
    """Configuration for matching headlines to sectors and labelling them."""

    sectors: Sequence[Sector]
    rules: Sequence[EventRule]
    company_names: DataFrame


@dataclass(frozen=True)
class Basis:
    """A run's inputs: headline log version, clock, and hashes of the sector searches, event rules and company names."""

    log_version: int
    clock: Clock
    searches: dict[str, str]
    rules: str
    names: str

    @classmethod
    def of(
        cls, log_version: int, clock: Clock, configuration: NewsConfiguration
    ) -> "Basis":
        """Build a ``Basis``, ignoring details that cannot affect articles, such as sector colour or row order."""
        search_digests = {
            sector.sector_id: _digest([sector.terms, sector.country])
            for sector in configuration.sectors
        }
        names_checksum = configuration.company_names.agg(
            count("*"), F.sum(xxhash64("name").cast("decimal(38)"))
        ).first()
        return cls(
            log_version,
            clock,
            search_digests,
            _digest(sorted(map(astuple, configuration.rules))),
            _digest(names_checksum),
        )

    @classmethod
    def from_json(cls, fields: dict) -> "Basis":
        now, horizon_days = fields["clock"]
        return cls(
            **fields | {"clock": Clock(datetime.fromisoformat(now), horizon_days)}
        )

    def to_json(self) -> dict:
        return asdict(self) | {
            "clock": [self.clock.now.isoformat(), self.clock.horizon_days]
        }

    def same_searches(self, other: "Basis") -> set[str]:
        """Return the IDs of the sectors that have the same search terms and country in ``other``."""
        return {
            sector_id for sector_id, _ in self.searches.items() & other.searches.items()
        }


def _digest(value: object) -> str:
    return hashlib.sha256(json.dumps(value, default=str).encode()).hexdigest()
