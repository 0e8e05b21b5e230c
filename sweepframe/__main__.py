"""CLI entry point for ``python -m sweepframe`` and ``spark-submit``."""

from sweepframe.cli import main

main()
