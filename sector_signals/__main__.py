"""CLI entry point for ``python -m sector_signals`` and ``spark-submit``."""

from sector_signals.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
