"""CLI entry point for ``python -m fuelcast`` and ``spark-submit``."""

import sys

from fuelcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
