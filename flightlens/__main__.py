"""CLI entry point for ``python -m flightlens`` and ``spark-submit``."""

import sys

from flightlens.cli import main

sys.exit(main())
