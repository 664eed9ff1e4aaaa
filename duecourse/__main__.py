"""CLI entry point for ``python -m duecourse`` and spark-submit."""

import sys

from duecourse.cli import main

if __name__ == "__main__":
    sys.exit(main())
