"""CLI entry point for ``python -m skyledger`` and ``spark-submit skyledger/__main__.py``."""

from skyledger.cli import main

main()
