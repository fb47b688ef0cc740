"""CLI entry point for ``python -m wordspan`` and ``spark-submit``."""

from wordspan.cli import main

if __name__ == "__main__":
    main()
