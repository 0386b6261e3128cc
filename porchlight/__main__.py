"""CLI entry point: run ``python -m porchlight`` or pass this file to ``spark-submit``."""

import sys

from porchlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
