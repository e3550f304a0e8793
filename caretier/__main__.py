"""CLI entry point for ``python -m caretier`` and ``spark-submit``."""

import sys

from caretier.cli import main

if __name__ == "__main__":
    sys.exit(main())
