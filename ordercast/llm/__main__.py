"""CLI entry point for ``python -m ordercast.llm JOB DATA_DIR [options]``."""

from ordercast.cli import main
from ordercast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
