"""CLI entry point for ``python -m pricepanel`` and ``spark-submit``."""

from pricepanel.cli import main

main()
