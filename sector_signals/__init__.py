"""Sector screening on Spark, combining news momentum with company registry structure."""

from sector_signals.clock import Clock
from sector_signals.session import build_session
from sector_signals.sources.stored_table import read_stored
from sector_signals.sources.tables import Tables

__all__ = ["Clock", "Tables", "build_session", "read_stored"]
