"""CLI entry point for ``python -m opslake`` and ``spark-submit``."""

import sys

from opslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
