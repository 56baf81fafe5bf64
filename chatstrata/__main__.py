"""CLI entry point. Run with ``python -m chatstrata`` or pass this file to spark-submit."""

import sys

from chatstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
