"""CLI entry point for ``python -m emotally`` and ``spark-submit``."""

import sys

from emotally.cli import main

if __name__ == "__main__":
    sys.exit(main())
