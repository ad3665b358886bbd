"""Manually maintained configuration: sectors, their activity-code prefixes and the keyword rules for events."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Sector:
    """An economic sector, with its display attributes and its search criteria for the news feed and archive."""

    sector_id: str
    sector_order: int
    nome: str
    cor: str
    terms: tuple[str, ...]
    country: str
    gkg_sources: tuple[str, ...] = ()
    theme_term: str | None = None
    org_term: str | None = None

    def __post_init__(self) -> None:
        for field_name in ("terms", "gkg_sources"):
            values = {value for value in getattr(self, field_name) if value is not None}
            object.__setattr__(self, field_name, tuple(sorted(values)))


@dataclass(frozen=True)
class PrefixRule:
    """Maps activity codes that start with ``prefix`` to the sector bucket ``code``."""

    sector_id: str
    rule_order: int
    prefix: str
    label: str
    code: str


@dataclass(frozen=True)
class EventRule:
    """Labels headlines that contain ``term``. The lowest ``rule_order`` takes precedence."""

    rule_order: int
    term: str
    tipo: str
    relevante: bool
