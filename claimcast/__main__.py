"""CLI entry point for ``python -m claimcast`` and ``spark-submit``."""

import sys

from claimcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
