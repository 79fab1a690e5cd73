"""CLI entry point for ``python -m yardledger`` and ``spark-submit``."""

import sys

from yardledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
