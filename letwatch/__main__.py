"""Entry point for `python -m letwatch` and spark-submit."""

import sys

from letwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
