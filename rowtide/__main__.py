"""CLI entry point for ``python -m rowtide`` and ``spark-submit``."""

from rowtide.cli import main

main()
