"""CLI entry point for `python -m civicline` and spark-submit."""

import sys

from civicline.cli import main

if __name__ == "__main__":
    sys.exit(main())
