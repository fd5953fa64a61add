"""CLI entry point for `python -m loadledger` and `spark-submit`."""

import sys

from loadledger.cli import main

sys.exit(main())
