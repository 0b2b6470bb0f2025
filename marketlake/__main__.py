"""CLI entry point: ``python -m marketlake --help``."""

import sys

from marketlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
