"""CLI entry point: ``python -m tillguard`` or ``spark-submit tillguard/__main__.py``."""

import sys

from tillguard.cli import main

sys.exit(main())
