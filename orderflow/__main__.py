"""CLI entry point for ``python -m orderflow`` and ``spark-submit``."""

import sys

from orderflow.cli import main

sys.exit(main())
