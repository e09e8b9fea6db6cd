"""CLI entry point for `python -m wattloom` and spark-submit."""

import sys

from wattloom.cli import main

sys.exit(main())
