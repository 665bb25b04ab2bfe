"""Entry point for ``python -m cardsift`` and for ``spark-submit``."""

from cardsift.cli import main

if __name__ == "__main__":
    main()
