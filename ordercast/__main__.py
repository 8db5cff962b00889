"""CLI entry point for ``python -m ordercast`` and ``spark-submit``."""

from ordercast.cli import main

if __name__ == "__main__":
    main()
