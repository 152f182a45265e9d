"""CLI entry point for ``python -m offertrail`` and ``spark-submit``."""

from offertrail.cli import main

main()
