"""CLI entry point for ``python -m clickledger`` and ``spark-submit``."""

import sys

from clickledger.cli import main

sys.exit(main())
