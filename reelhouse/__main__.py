"""CLI entry point for `python -m reelhouse` and spark-submit."""

import sys

from reelhouse.cli import main

sys.exit(main())
