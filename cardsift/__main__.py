"""Entry point for ``python -m cardsift`` and ``spark-submit``."""

from cardsift.cli import main

main()
