"""CLI entry point for corpus jobs: ``python -m caretier.llm JOB DATA_DIR [--save FOLDER]``."""

import sys

from caretier.cli import main
from caretier.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
